"""Corpus analytics against brute force: near-duplicate pairs, collaboration clusters, sketches."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from galley.functions import names
from galley.operators import analytics, phrases
from galley.operators import contributors as contrib
from galley.operators.prepare import recode_category


def shingles(text):
    if text is None:
        return set()
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_against_all_pairs(spark):
    rng = np.random.default_rng(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocab, 120)) for _ in range(12)]
    rows, rid = [], 0
    for text in base:
        words = text.split()
        for variant in range(3):
            # Made-up abstracts: a text and copies with a few words replaced.
            changed = list(words)
            for _ in range(variant * 3):
                changed[rng.integers(len(changed))] = "zz"
            rid += 1
            rows.append((rid, " ".join(changed).upper() if variant == 2 else " ".join(changed)))
    rows += [(rid + 1, "too short text"), (rid + 2, None), (rid + 3, rows[0][1])]
    df = spark.createDataFrame(rows, "record_id long, abstract string")
    got = {(r.record_id_a, r.record_id_b): r.similarity
           for r in analytics.near_duplicate_abstracts(df).collect()}
    sets = {r: shingles(t) for r, t in rows}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if not sa or not sb:
            assert (a, b) not in got
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.9:
            assert (a, b) in got, (a, b, j)
        if (a, b) in got:
            assert j >= 0.7 and abs(got[(a, b)] - j) < 1e-12
    assert all(a < b for a, b in got)


def test_shingles_are_never_broadcast(spark):
    texts = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(F.lit("w"), F.floor(F.col("id") / 2) * 40 + i)))
    pairs = analytics.near_duplicate_abstracts(spark.range(40).select(F.col("id").alias("record_id"), F.concat(
        texts, F.when(F.col("id") % 2 == 0, " end").otherwise("")).alias("abstract")))
    assert pairs.count() == 20
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join" in line and "strategy=merge" in line]
    assert len(joined) == 2, plan


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_record = {}
    for name, record in edges:
        find(name)
        by_record.setdefault(record, []).append(name)
    for members in by_record.values():
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


@pytest.fixture(scope="module")
def contributors(spark, data_dir):
    subs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "submissions.parquet"))
    return contrib.build_contributors(subs)


def test_coauthor_components_match_union_find(contributors):
    got = {r.index_name: (r.component, r.component_size)
           for r in analytics.coauthor_components(contributors).collect()}
    edges = [(r.n, r.record_id) for r in contributors.select(
        names.index_name(F.col("full_name")).alias("n"), "record_id").collect()]
    assert got == union_find_components(edges)


def test_approx_distinct_within_five_percent(spark, data_dir):
    subs = recode_category(spark.read.parquet(os.path.join(data_dir, "sf0.01", "submissions.parquet")))
    rows = contrib.contributor_rows(contrib.with_contributors(subs), keep=("record_id", "chapter"))
    keyed = rows.withColumn("index_name", names.index_name(F.col("full_name")))
    exact = {r.chapter: r.n for r in keyed.groupBy("chapter").agg(F.count_distinct("index_name").alias("n")).collect()}
    exact_all = keyed.select("index_name").distinct().count()
    for r in analytics.approx_distinct_authors(rows, subs.select("chapter")).collect():
        want = exact_all if r.scope == "all" else exact.get(r.chapter, 0)
        assert abs(r.estimate - want) <= 0.05 * max(want, 1), (r, want)


def test_length_quantiles_rank_error(spark, data_dir):
    subs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "submissions.parquet"))
    got = {r.chapter: r for r in analytics.abstract_length_quantiles(subs).collect()}
    counts = {}
    for r in recode_category(subs).select("chapter", "abstract").collect():
        if r.abstract is not None:
            counts.setdefault(r.chapter, []).append(len(regex.findall(r"[^ \t\n\x0B\f\r\u00a0]+", r.abstract)))
    for chapter, values in counts.items():
        values = np.sort(np.array(values))
        row = got[chapter]
        assert row.n == len(values)
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values) + 1, (chapter, q, v)


def test_subject_phrases_store_only_common_phrases(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "work_dir", lambda session, name: str(tmp_path / name))
    texts = [(i, "Vagus nerve", " ".join(f"w{i}x{k}" for k in range(50))) for i in range(6)]
    records = spark.createDataFrame(texts, "record_id long, title string, abstract string")
    assert {(r.phrase, r.record_id, r.n) for r in phrases.subject_index(records).collect()} == {("vagus nerve", i, 1) for i in range(6)}
    totals = spark.read.parquet(str(tmp_path / "subject-phrases" / "totals"))
    assert totals.where("size > 1").count() == 1 and totals.where("size = 1").count() == 302
