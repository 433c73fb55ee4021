"""Proceedings documents: totals add up, every record appears once, output parses, links resolve,
and the written document reads back in order."""

from __future__ import annotations

import json
import os
import re
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from galley.operators.prepare import prepare_submissions
from galley.plans import documents
from galley.sources.storage import read_document, write_document


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def prepared(request, spark, data_dir):
    subs = spark.read.parquet(os.path.join(data_dir, request.param, "submissions.parquet"))
    return prepare_submissions(subs).cache()


def ordered(frags):
    rows = sorted((r.pos, r.fragment) for r in frags.collect())
    assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
    return [f for _, f in rows]


def test_contents_totals_add_up(prepared):
    lines = ordered(documents.table_of_contents(prepared))
    topic_sum, chapters = 0, 0
    for line in lines:
        m = re.search(r"\.\.\. (\d+) resumos</p>$", line)
        if m:
            topic_sum += int(m.group(1))
        m = re.search(r"Total na seção: (\d+) resumos", line)
        if m:
            assert int(m.group(1)) == topic_sum
            chapters += topic_sum
            topic_sum = 0
    grand = int(re.search(r"Total geral (\d+) resumos", lines[-1]).group(1))
    assert grand == prepared.count() == chapters


def test_body_holds_every_block_once_in_publication_order(prepared):
    lines = ordered(documents.document_body(prepared))
    blocks = {r.record_id: r.block for r in documents.record_blocks(prepared).collect()}
    order = sorted((r.pos, r.record_id) for r in documents.publication_order(prepared).collect())
    assert [line for line in lines if line.startswith("<p ")] == [blocks[record] for _, record in order]
    # Abstracts stand in the body as prepared, so characters that XML forbids are taken out to parse it.
    ET.fromstring(re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f]", " ", "\n".join(lines)))


def test_author_index_and_dump_parse(prepared):
    ET.fromstring("<index>" + "\n".join(ordered(documents.author_index(prepared))) + "</index>")
    dump = ordered(documents.xml_dump(prepared))
    records = ET.fromstring("\n".join(dump)).findall("article-dump")
    ids = [int(r.get("article_id")) for r in records]
    assert ids == sorted(r.record_id for r in prepared.select("record_id").collect())
    assert [json.loads(r.findtext("metadata_json"))["record_id"] for r in records] == ids


def test_record_blocks_use_plain_identifier_anchor(prepared):
    for r in documents.record_blocks(prepared).select("pub_id", "block").collect():
        assert r.block.startswith(f'<p class="abstractid-p"><a name="{r.pub_id.replace(chr(160), "")}">')


def test_written_documents_link_and_read_back(spark, prepared):
    out = tempfile.mkdtemp(prefix="docs-")
    paths = {name: write_document(build(prepared), f"{out}/{name}", in_order=name == "body")
             for name, build in (("contents", documents.table_of_contents),
                                 ("index", documents.author_index), ("body", documents.document_body))}
    shared = Counter(r.pub_id.replace("\u00a0", "") for r in prepared.select("pub_id").collect())
    found = {r.key: r.n_targets for r in documents.link_integrity_check(spark, paths).collect()}
    assert found.items() <= {k: n for k, n in shared.items() if n > 1}.items()
    body = sorted((r.pos, r.fragment) for r in documents.document_body(prepared).collect())
    back = sorted((r.line_no, r.line) for r in read_document(spark, paths["body"]).collect())
    assert "\n".join(f for _, f in body) == "\n".join(line for _, line in back)
