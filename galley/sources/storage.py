"""Table and document sinks.

A stored table is a folder of versions, ``<path>/version=N``. Replacing the table writes the rows
as the next version; the table's current content is its newest version whose write committed
(Spark's ``_SUCCESS`` marker). A rerun therefore shows the same rows instead of adding to them,
and a write that fails part way leaves the previous version readable. Nothing is deleted:
older versions stay until their owner prunes them. Documents are fragment tables written the
same way as ordered text part files; reading a version's part files in name order gives the
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.operators.ordering import global_row_number

_VERSION = "version="


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath, jvm


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """``(number, committed)`` of every version folder under ``path``."""
    fs, root, jvm = _filesystem(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION) and name[len(_VERSION):].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[len(_VERSION):]), bool(done)))
    return sorted(out)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the new content of the table at ``path``; returns the version folder.

    The rows go to a new version folder, so ``df`` may read the table's current version, and a
    failed write leaves that version current. Two writers never share a folder: a clash fails
    the later write.
    """
    path = path.rstrip("/")
    number = max((n for n, _ in _versions(df.sparkSession, path)), default=0) + 1
    target = f"{path}/{_VERSION}{number}"
    df.write.mode("errorifexists").format(fmt).save(target)
    return target


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest committed version of the table at ``path``."""
    done = [n for n, ok in _versions(spark, path.rstrip("/")) if ok]
    if not done:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return f"{path.rstrip('/')}/{_VERSION}{done[-1]}"


def has_version(spark: SparkSession, path: str) -> bool:
    return any(ok for _, ok in _versions(spark, path.rstrip("/")))


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current content of a table stored by :func:`replace_table`."""
    return spark.read.format(fmt).load(current_version(spark, path))


def write_document(fragments: DataFrame, path: str, pos: str = "pos",
                   fragment: str = "fragment", in_order: bool = False) -> str:
    """Write a fragment table as a text document: one line per fragment, in ``pos`` order.

    The rows are range-partitioned on ``pos`` and sorted inside each partition, so part file
    ``i`` holds the i-th slice of the document and no task has to hold the whole of it. Fragments
    that were just numbered by ``ordering.global_row_number`` already lie like that: with
    ``in_order`` they are written as they are.
    """
    ordered = fragments.select(pos, fragment)
    if not in_order:
        ordered = ordered.repartitionByRange(F.col(pos)).sortWithinPartitions(pos)
    return replace_table(ordered.select(F.col(fragment).alias("value")), path, fmt="text")


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and read the stored rows back."""
    return df.sparkSession.read.schema(df.schema).parquet(replace_table(df, path))


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a document written by :func:`write_document` as ``(line_no, line)``.

    ``path`` is the document's folder or one of its version folders (the newest committed one is
    taken for a document folder). Part files are taken by part number and lines in file order;
    ``line_no`` is 1-based over the whole document.
    """
    if not path.rstrip("/").rsplit("/", 1)[-1].startswith(_VERSION):
        path = current_version(spark, path)
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("value").alias("line"),
                     F.col("_metadata.file_name").alias("__file"),
                     F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__seq")))
    part = F.regexp_extract("__file", r"^part-(\d+)", 1).try_cast("long")
    order: list[Column] = [part, F.col("__file"), F.col("__block"), F.col("__seq")]
    numbered = global_row_number(lines, order, name="line_no")
    return numbered.select("line_no", "line")
