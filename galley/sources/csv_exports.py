"""Delivered CSV exports: whole-file reads, record splitting and typed binding.

A CSV file may hold quoted fields that span lines, so it cannot be split inside a file. Spark
reads many files in parallel (one row per file); inside each task a small helper splits each
file into records and keeps the difference between an
unquoted empty field (NULL) and a quoted one (``''``). Everything after that split (binding by
position, trimming, casting, quarantine, merging) is done with Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.functions.text import strip_spaces
from galley.sources.tables import SUBMISSION_COLUMNS

BOM = "\ufeff"

RECORD_SCHEMA = ("file_name string, row_no int, n_fields int, fields array<string>, "
                 "exported_us bigint, received_us bigint")


# A quoted field up to its separator, else everything up to the next comma or record end. A carriage return
# only ends a record together with a line feed or the end of the file.
_FIELD = re.compile(r'"([^"]*(?:""[^"]*)*)"(?=,|\r?\n|\r?\Z)|([^,\r\n]*(?:\r(?!\n|\Z)[^,\r\n]*)*)')
_RECORD_END = re.compile(r"\r?\n|\r?\Z")


def split_records(text: str) -> list[list[str | None]]:
    """Split one CSV document into records (header included).

    Comma separator, ``"`` quoting with doubled quotes inside; LF or CRLF record ends; a leading
    byte-order mark is dropped. Unquoted empty fields are ``None``; blank lines are skipped.
    A record with a quote that is never closed, or with text after a closing quote, becomes a
    single field that holds it as written, so that it is reported as ragged; the next line starts
    a new record.
    """
    records: list[list[str | None]] = []
    at = begin = len(BOM) if text.startswith(BOM) else 0
    fields: list[str | None] = []
    broken = False
    while at < len(text) or fields:
        field = _FIELD.match(text, at)
        quoted, plain = field.groups()
        fields.append(quoted.replace('""', '"') if quoted is not None else plain or None)
        broken |= bool(plain) and plain.startswith('"')
        at = field.end()
        if text.startswith(",", at):
            at += 1
            continue
        if broken:
            records.append([text[begin:at]])
        elif at > begin:
            records.append(fields)
        at = begin = _RECORD_END.match(text, at).end()
        fields, broken = [], False
    return records


def _records_of_files(batches):
    """The data records of each file, one batch per file so that memory is bounded by one file."""
    import pyarrow as pa

    for batch in batches:
        for file in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            if file["content"] is None:
                continue
            records = split_records(file["content"])[1:]
            n = len(records)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file["file_name"]] * n, pa.string()), pa.array(range(1, n + 1), pa.int32()),
                 pa.array(map(len, records), pa.int32()), pa.array(records, pa.list_(pa.string())),
                 pa.array([file["exported_us"]] * n, pa.int64()), pa.array([file["received_us"]] * n, pa.int64())],
                names=["file_name", "row_no", "n_fields", "fields", "exported_us", "received_us"])


def csv_records(files: DataFrame) -> DataFrame:
    """``(file_name, content[, exported_at, received_at])`` files → one row per data record (the
    header is not a record): ``file_name``, 1-based ``row_no``, ``n_fields``, the raw ``fields``
    array, and the file's stamps as microseconds when given."""
    cols = files.columns

    def micros(name: str) -> Column:
        return (F.unix_micros(name) if name in cols else F.lit(None)).cast("bigint")

    return files.select("file_name", "content", micros("exported_at").alias("exported_us"),
                        micros("received_at").alias("received_us")).mapInArrow(
        _records_of_files, RECORD_SCHEMA)


def whole_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file of ``folder`` as one value: ``(file_name, content)``, content unchanged
    (byte-order mark, line ends and final newline kept)."""
    return (spark.read.text(folder, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("content")))


@dataclass
class CsvScan:
    """Result of a CSV folder scan: the well-formed records and the ragged ones."""
    records: DataFrame
    ragged: DataFrame


def csv_scan(spark: SparkSession, folder: str, columns=SUBMISSION_COLUMNS) -> CsvScan:
    """Read a folder of headed CSV files with every column as text.

    Values are exactly as written (no trimming); records whose field count differs from the
    number of columns are returned apart, with file name and position, instead of being bound.
    """
    recs = csv_records(whole_text_scan(spark, folder))
    width = len(columns)
    good = recs.where(F.col("n_fields") == width).select(
        "file_name", "row_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])
    ragged = recs.where(F.col("n_fields") != width).select("file_name", "row_no", "n_fields")
    return CsvScan(good, ragged)


def typed_load(df: DataFrame, columns=SUBMISSION_COLUMNS, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Bind all-text rows to the submissions schema by position, trim U+0020 and cast.

    A value that does not cast fails the job (ANSI casts), as a load should.
    """
    bound = df.toDF(*columns)
    out = []
    for c in columns:
        v = strip_spaces(F.col(c))
        if c == "record_id":
            v = v.cast("bigint")
        elif c == "presented_on":
            v = F.to_date(v, date_format)
        out.append(v.alias(c))
    return bound.select(*out)


# Reasons a delivered record is returned to the organizer, in the order they are checked.
QUARANTINE_REASONS = ("ragged", "bad_record_id", "bad_date")


def _field(i: int) -> Column:
    return strip_spaces(F.col("fields")[i])


def _reason(width: int) -> Column:
    rid = _field(0)
    rid_ok = rid.isNotNull() & rid.rlike("^[0-9]+\\z") & rid.try_cast("bigint").isNotNull()
    day = _field(SUBMISSION_COLUMNS.index("presented_on"))
    day_ok = day.isNull() | (day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z")
                             & F.try_to_date(day, "yyyy-MM-dd").isNotNull())
    return (F.when(F.col("n_fields") != width, F.lit("ragged"))
            .when(~rid_ok, F.lit("bad_record_id"))
            .when(~day_ok, F.lit("bad_date")))


@dataclass
class ExportLoad:
    """Typed delivered rows and the quarantined records, which together cover every record."""
    rows: DataFrame
    quarantine: DataFrame


def load_exports(exports: DataFrame) -> ExportLoad:
    """Parse every delivered file into typed submission rows plus a quarantine.

    Fields bind by position, lose leading and trailing U+0020 and are cast; ``record_id`` must be
    decimal digits that fit a bigint and ``presented_on`` a valid ``yyyy-MM-dd`` date or NULL.
    Each delivered row keeps its file's ``exported_at`` and ``received_at``.
    """
    width = len(SUBMISSION_COLUMNS)
    recs = csv_records(exports)
    with_reason = recs.withColumn("reason", _reason(width))
    quarantine = with_reason.where(F.col("reason").isNotNull()).select(
        "file_name", "row_no", "reason", F.col("fields")[0].alias("raw_record_id"))
    good = with_reason.where(F.col("reason").isNull())
    typed = []
    for i, c in enumerate(SUBMISSION_COLUMNS):
        v = _field(i)
        if c == "record_id":
            v = v.cast("bigint")
        elif c == "presented_on":
            v = F.try_to_date(v, "yyyy-MM-dd")
        typed.append(v.alias(c))
    rows = good.select("file_name", "row_no",
                       F.timestamp_micros("exported_us").alias("exported_at"),
                       F.timestamp_micros("received_us").alias("received_at"), *typed)
    return ExportLoad(rows, quarantine)
