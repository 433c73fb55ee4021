"""Audits that depend on the contributor parse, checked against the plain-Python parse."""

from __future__ import annotations

import json
import os

import pytest

from galley.operators import contributors as contrib
from galley.plans import jobs

from test_contributors import fold, parse_authors

CHAPTERS = {"Aprovado para Apresentação Oral": "Oral", "Aprovado para Pôster Impresso": "Pôster"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return spark.read.parquet(os.path.join(folder, "submissions.parquet")).collect()


def test_incomplete_records(spark, folder, records):
    got = {tuple(r) for r in jobs.incomplete_records(spark, folder).collect()}
    want = set()
    for r in records:
        flags = (not parse_authors(r.authors, r.responsible), r.topic is None, CHAPTERS.get(r.modality) is None)
        if any(flags):
            want.add((r.record_id, r.modality, *flags))
    assert got == want


def test_missing_corresponding_author(spark, folder, records):
    got = {tuple(r) for r in jobs.missing_corresponding_author(spark, folder).collect()}
    want = set()
    for r in records:
        people = parse_authors(r.authors, r.responsible)
        if r.responsible is not None and people and not any(p[6] for p in people):
            want.add((r.record_id, r.responsible, len(people)))
    assert got == want


def test_suspect_names(spark, folder, records):
    got = {tuple(r) for r in jobs.suspect_names(spark, folder).collect()}
    want = set()
    for r in records:
        for pos, full, short, aff, cid, aff_id, corr in parse_authors(r.authors, r.responsible):
            if len(full) > 50 or any(w in fold(full) for w in contrib.INSTITUTION_WORDS):
                want.add((r.record_id, cid, aff_id, full))
    assert got == want


def test_record_metadata_json(spark, folder, records):
    got = {r.record_id: json.loads(r.metadata) for r in jobs.record_metadata(spark, folder).collect()}
    for r in records:
        doc = got[r.record_id]
        assert "abstract" not in doc and "authors" not in doc
        assert doc["title"] == r.title and doc["chapter"] == CHAPTERS.get(r.modality)
        assert doc["presented_on"] == (r.presented_on.isoformat() if r.presented_on else None)
        people = parse_authors(r.authors, r.responsible)
        if not people:
            assert doc["contributors"] is None
            continue
        assert [(c["contrib_id"], c["full_name"], c["short_name"], c["affiliation"], c["aff_id"],
                 c["is_corresponding"]) for c in doc["contributors"]] == \
            [(cid, full, short, aff, aff_id, corr) for _, full, short, aff, cid, aff_id, corr in people]
