"""Stored tables: replacement never appends, and a failed write leaves the previous version."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from galley.sources.storage import read_current, read_document, replace_table, write_document


def test_replace_never_appends_and_survives_a_failed_write(spark):
    path = tempfile.mkdtemp(prefix="table-") + "/t"
    first = spark.range(10).withColumn("v", F.lit("a"))
    replace_table(first, path)
    replace_table(first, path)
    assert read_current(spark, path).count() == 10
    broken = spark.range(5).withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise("b"))
    with pytest.raises(Exception):
        replace_table(broken, path)
    assert sorted(r.v for r in read_current(spark, path).collect()) == ["a"] * 10
    replace_table(spark.range(3).withColumn("v", F.lit("c")), path)
    assert sorted(r.v for r in read_current(spark, path).collect()) == ["c"] * 3


def test_document_round_trip_keeps_order(spark):
    path = tempfile.mkdtemp(prefix="doc-") + "/d"
    frags = spark.range(1, 2001, numPartitions=7).select(
        F.col("id").alias("pos"), F.concat(F.lit("line "), F.col("id").cast("string")).alias("fragment"))
    write_document(frags, path)
    back = [(r.line_no, r.line) for r in read_document(spark, path).collect()]
    assert sorted(back) == [(i, f"line {i}") for i in range(1, 2001)]


def test_parts_are_read_by_number_beyond_five_digits(spark):
    folder = tempfile.mkdtemp(prefix="document-") + "/version=1"
    os.mkdir(folder)
    for part, line in ((99_999, "first"), (100_000, "second")):
        with open(f"{folder}/part-{part:05d}-x.txt", "w") as out:
            out.write(line + "\n")
    assert [r.line for r in read_document(spark, folder).orderBy("line_no").collect()] == ["first", "second"]
