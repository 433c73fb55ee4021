"""Delivered CSV files: splitting, scanning a folder, typed loading, quarantine and merging."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from galley.operators.exports import merge_export_batches
from galley.sources import csv_exports
from galley.sources.tables import SUBMISSION_COLUMNS

HEADER = ",".join(SUBMISSION_COLUMNS)


def row(*values):
    """A 17-field CSV line: given leading values, then empty unquoted fields."""
    vals = list(values) + [""] * (len(SUBMISSION_COLUMNS) - len(values))
    return ",".join(vals)


# Made-up delivery: byte-order mark, CRLF, quoted line break, doubled quotes, "" versus empty.
FILE_A = "\ufeff" + "\r\n".join([
    HEADER,
    row("10", '"Title, with comma"', '"line one\nline two"', "Neuro", '""', "12"),
    row("11", '"He said ""hi"""', "", "", "", ""),
    "12,too,few,fields",
]) + "\r\n"
FILE_B = "\n".join([
    HEADER,
    row(" 13 ", "T", "abstract", "", "", "", "2026-03-04"),
    row("x14", "bad id"),
    row("15", "bad date", "", "", "", "", "04/03/2026"),
]) + "\n"


def test_split_records_keeps_null_and_empty():
    recs = csv_exports.split_records(FILE_A)
    assert recs[0][0] == "record_id"
    first = recs[1]
    assert first[1] == "Title, with comma" and first[2] == "line one\nline two"
    assert first[4] == "" and first[6] is None
    assert recs[2][1] == 'He said "hi"'
    assert len(recs[3]) == 4


def test_csv_scan_folder(spark):
    folder = tempfile.mkdtemp(prefix="csv-scan-")
    for name, content in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    scan = csv_exports.csv_scan(spark, folder)
    got = {(r.file_name, r.row_no): r for r in scan.records.collect()}
    assert set(got) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2), ("b.csv", 3)}
    assert got[("a.csv", 1)].modality == "" and got[("a.csv", 1)].presented_on is None
    assert got[("b.csv", 1)].record_id == " 13 "
    assert [(r.file_name, r.row_no, r.n_fields) for r in scan.ragged.collect()] == [("a.csv", 3, 4)]


def test_load_exports_types_and_quarantine(spark):
    stamp = dt.datetime(2026, 1, 1, 12, 0)
    files = spark.createDataFrame(
        [("a.csv", stamp, stamp, FILE_A), ("b.csv", stamp, stamp, FILE_B)],
        "file_name string, exported_at timestamp, received_at timestamp, content string")
    loaded = csv_exports.load_exports(files)
    rows = {r.record_id: r for r in loaded.rows.collect()}
    assert set(rows) == {10, 11, 13}
    assert rows[13].presented_on == dt.date(2026, 3, 4)
    reasons = {(r.file_name, r.row_no): r.reason for r in loaded.quarantine.collect()}
    assert reasons == {("a.csv", 3): "ragged", ("b.csv", 2): "bad_record_id", ("b.csv", 3): "bad_date"}


def test_merge_newest_export_wins_and_is_idempotent(spark):
    base = spark.createDataFrame([(1, "old one"), (2, "old two")], "record_id bigint, title string")
    base = base.select(*[F.col(c) if c in base.columns
                         else F.lit(None).cast("date" if c == "presented_on" else "string").alias(c)
                         for c in SUBMISSION_COLUMNS])
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    delivered = spark.createDataFrame(
        [(1, "newer", t2, t1, "f2", 1), (1, "older", t1, t2, "f1", 1), (3, "new record", t1, t1, "f1", 2)],
        "record_id bigint, title string, exported_at timestamp, received_at timestamp, file_name string, row_no int")
    delivered = delivered.select(
        *[F.col(c) if c in delivered.columns else F.lit(None).cast("date" if c == "presented_on" else "string").alias(c)
          for c in SUBMISSION_COLUMNS], "exported_at", "received_at", "file_name", "row_no")
    once = {r.record_id: r.title for r in merge_export_batches(base, delivered).collect()}
    assert once == {1: "newer", 2: "old two", 3: "new record"}
    twice = {r.record_id: r.title for r in merge_export_batches(base, delivered.unionByName(delivered)).collect()}
    assert twice == once


def test_broken_quotes_and_lone_carriage_returns_lose_no_record():
    # Made-up delivery: a quote that is never closed in the last field, and one in the middle of a record.
    text = 'a,b\n1,"open\n2,x\ry\r\n"open,3\n4,"a ""b"", c\nd"\n"x"y,5\n6,""'
    assert csv_exports.split_records(text) == [
        ["a", "b"], ['1,"open'], ["2", "x\ry"], ['"open,3'], ["4", 'a "b", c\nd'], ['"x"y,5'], ["6", ""]]


def test_unclosed_quote_is_quarantined(spark):
    text = "\n".join([HEADER, row("1", "first")[:-1] + ',"open', row("2", "second"), row("3", "third")])
    files = spark.createDataFrame([("f.csv", text)], "file_name string, content string")
    assert [(r.row_no, r.n_fields) for r in csv_exports.csv_records(files).orderBy("row_no").collect()] == [(1, 1), (2, 17), (3, 17)]
