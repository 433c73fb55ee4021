"""Streaming jobs: restarts change nothing, later deliveries win, counts equal the batch job."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from galley.operators.aggregates import topic_counts
from galley.sources.tables import SUBMISSION_COLUMNS, SUBMISSION_SCHEMA
from galley.streaming import ingest

from test_csv_exports import FILE_A, FILE_B, HEADER, row


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def exports(spark, items):
    return spark.createDataFrame(items, "file_name string, exported_at timestamp, received_at timestamp, content string")


def test_export_ingest_restarts_and_later_files(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    subs = spark.createDataFrame([(10, "stored")], "record_id bigint, title string").select(
        *[F.col(c) if c in ("record_id", "title")
          else F.lit(None).cast("date" if c == "presented_on" else "string").alias(c) for c in SUBMISSION_COLUMNS])
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    args = (f"{root}/source/*", f"{root}/checkpoint", f"{root}/table", f"{root}/quarantine", subs)
    exports(spark, [("a.csv", t1, t1, FILE_A), ("b.csv", t1, t1, FILE_B)]).write.parquet(f"{root}/source/b0")
    ingest.run_export_ingest(spark, *args)
    first = rows(ingest.read_ingested(spark, f"{root}/table"))
    assert {r[0] for r in first} == {10, 11, 13}
    ingest.run_export_ingest(spark, *args)
    assert rows(ingest.read_ingested(spark, f"{root}/table")) == first
    # Made-up later delivery: record 10 corrected, exported after the first files but
    # received before them.
    newer = "\n".join([HEADER, row("10", "corrected")]) + "\n"
    exports(spark, [("c.csv", t2, t1, newer)]).write.parquet(f"{root}/source/b1")
    ingest.run_export_ingest(spark, *args)
    titles = {r.record_id: r.title for r in ingest.read_ingested(spark, f"{root}/table").collect()}
    assert titles[10] == "corrected" and set(titles) == {10, 11, 13}


def test_topic_counts_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-counts-")
    data = spark.createDataFrame(
        [(i, f"t{i % 3}" if i % 5 else None, "Aprovado para Pôster Impresso" if i % 4 else "x") for i in range(40)],
        "record_id bigint, topic string, modality string")
    full = data.select(*[F.col(c) if c in data.columns
                         else F.lit(None).cast(SUBMISSION_SCHEMA[c].dataType).alias(c) for c in SUBMISSION_COLUMNS])
    for i, part in enumerate((full.where("record_id < 15"), full.where("record_id >= 15"))):
        part.write.parquet(f"{root}/source/b{i}")
        ingest.run_topic_counts(spark, f"{root}/source/*", f"{root}/checkpoint", f"{root}/counts")
    ingest.run_topic_counts(spark, f"{root}/source/*", f"{root}/checkpoint", f"{root}/counts")
    assert rows(ingest.read_counts(spark, f"{root}/counts")) == rows(topic_counts(full))
