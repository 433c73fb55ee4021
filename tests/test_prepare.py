"""Markup cleaning, public identifiers and global numbering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from galley.functions import text
from galley.operators import prepare
from galley.operators.ordering import global_row_number

NBSP = "\u00a0"


def one(spark, col):
    return spark.range(1).select(col.alias("v")).collect()[0].v


@pytest.mark.parametrize("raw, expected", [
    ("p<0.05 & q>1", "p&lt;0.05 &amp; q&gt;1"),
    ("already &lt; and &amp; and & alone", "already &lt; and &amp; and &amp; alone"),
    ("&quot; stays escaped as text", "&amp;quot; stays escaped as text"),
])
def test_escape_markup_is_idempotent(spark, raw, expected):
    once = one(spark, text.escape_markup(F.lit(raw)))
    assert once == expected
    assert one(spark, text.escape_markup(F.lit(once))) == once


def test_highlight_headings(spark):
    got = one(spark, text.highlight_headings(F.lit("Introduction: x. Case Report: y. INTRODUCTION: z")))
    assert got == ('<span class="destaque">Introduction</span>: x. '
                   '<span class="destaque">Case Report</span>: y. INTRODUCTION: z')
    assert one(spark, text.highlight_headings(F.lit(got))) == got


@pytest.mark.parametrize("value, ok", [
    ("plain text", True),
    ('<span class="destaque">Methods</span>: fine', True),
    ("a < b", False),
    ("<b>open", False),
    ("</galleywrap> sneaky", False),
    (None, True),
])
def test_well_formed_flag(spark, value, ok):
    assert one(spark, text.is_well_formed_content(F.lit(value).cast("string"))) is ok


def test_slug_and_fold(spark):
    assert one(spark, text.slug(F.lit("Pôster Impresso!"))) == "poster_impresso_"
    assert one(spark, text.fold(F.lit("Ação é"))) == "ACAO E"


def brute_force_ids(rows):
    talks = sorted(r for r, p in rows if p is None)
    rank = {r: i for i, r in enumerate(talks, start=1)}
    out = {}
    for r, p in rows:
        if p is None:
            n = str(rank[r])
            out[r] = "TL" + NBSP + (n if len(n) >= 2 else n.rjust(2, "0"))
        else:
            out[r] = "PO" + NBSP + (p if len(p) >= 4 else p.rjust(4, "0"))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_public_ids_match_rules(spark, data_dir, tables):
    subs = spark.read.parquet(os.path.join(data_dir, tables, "submissions.parquet"))
    got = {r.record_id: r.pub_id for r in prepare.assign_public_ids(subs.select("record_id", "panel")).collect()}
    want = brute_force_ids([(r.record_id, r.panel) for r in subs.select("record_id", "panel").collect()])
    assert got == want


def test_talk_ranks_never_truncate(spark):
    df = spark.range(1, 121).select(F.col("id").alias("record_id"), F.lit(None).cast("string").alias("panel"))
    ids = {r.record_id: r.pub_id for r in prepare.assign_public_ids(df).collect()}
    assert ids[5] == f"TL{NBSP}05" and ids[100] == f"TL{NBSP}100" and len(set(ids.values())) == 120


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_global_row_number_is_gap_free_and_ordered(spark, partitions):
    df = spark.range(0, 5000, numPartitions=partitions).select(
        ((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    rows = global_row_number(df, [F.col("g"), F.col("k")]).collect()
    got = sorted((r.pos, r.g, r.k) for r in rows)
    want = [(i + 1, g, k) for i, (g, k) in enumerate(sorted((r.g, r.k) for r in rows))]
    assert got == want


def test_unique_key_check_strict(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None)], "record_id long, pub_id string")
    report = prepare.unique_key_check(df, {"pub_id": F.col("pub_id")})
    assert [tuple(r) for r in report.collect()] == [("pub_id", "a", 2)]
    with pytest.raises(prepare.CheckFailed):
        prepare.unique_key_check(df, {"pub_id": F.col("pub_id")}, strict=True)
