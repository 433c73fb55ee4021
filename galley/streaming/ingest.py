"""Structured Streaming jobs that keep tables current as files arrive.

Both jobs read a folder as a file stream, keep their progress in a checkpoint folder, and apply
each micro-batch with ``foreachBatch``. Applying a batch is idempotent (counts are kept by the
streaming state store; record versions are merged by maximum into a new snapshot per batch), so
a batch replayed after a stop between writing its result and committing its offset changes
nothing. Every run uses the
``availableNow`` trigger: it processes what has arrived, then stops; the next run resumes from
the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.operators.aggregates import topic_counts
from galley.operators.exports import newest_versions, versioned
from galley.sources import csv_exports
from galley.sources.storage import _filesystem, has_version, read_current, replace_table
from galley.sources.tables import SUBMISSION_SCHEMA

EXPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])


SEED_EPOCH = -1


def _snapshot_path(table_path: str, epoch: int) -> str:
    return f"{table_path.rstrip('/')}/epoch={epoch}"


def _snapshots(spark: SparkSession, table_path: str) -> list[int]:
    """Epochs of the snapshots under ``table_path`` that hold a committed version."""
    fs, root, _ = _filesystem(spark, table_path)
    if not fs.exists(root):
        return []
    epochs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("epoch=")):
            continue
        try:
            epoch = int(name[len("epoch="):])
        except ValueError:
            continue
        if has_version(spark, _snapshot_path(table_path, epoch)):
            epochs.append(epoch)
    return sorted(epochs)


def run_topic_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_path: str,
                     schema: T.StructType = SUBMISSION_SCHEMA):
    """Process the submission files that have arrived in ``source_dir`` and store the current
    counts per ``(chapter, topic)`` at ``table_path``. Returns when all available files are done.

    The running counts live in the streaming state store under ``checkpoint_dir``; each batch
    replaces the stored table with the complete result.
    """
    stream = spark.readStream.schema(schema).parquet(source_dir)
    counts = topic_counts(stream)

    def store(batch: DataFrame, epoch_id: int) -> None:
        replace_table(batch, table_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_export_ingest(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_path: str,
                      quarantine_path: str, submissions: DataFrame) -> None:
    """Apply the delivered export files that have arrived in ``source_dir`` to the submissions
    table kept under ``table_path``; returns when all available files are done.

    The table is kept as one snapshot folder per micro-batch (``epoch=N``), seeded from
    ``submissions`` on the first run. Batch ``N`` reads the newest committed snapshot before
    ``N`` and writes snapshot ``N``, so a batch replayed after a failure rewrites its own snapshot
    from the same input and nothing is ever lost or counted twice. Each record keeps its winning
    version (export time, arrival time, file name, row), so a late file with an older export
    time loses to newer data whatever the batch boundaries. Quarantined records of each batch
    are stored under ``quarantine_path`` by batch number.
    """
    if not _snapshots(spark, table_path):
        replace_table(versioned(submissions, delivered=False), _snapshot_path(table_path, SEED_EPOCH))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        loaded = csv_exports.load_exports(batch)
        before = [e for e in _snapshots(spark, table_path) if e < epoch_id][-1]
        current = read_current(spark, _snapshot_path(table_path, before))
        merged = newest_versions(current.unionByName(versioned(loaded.rows, delivered=True)))
        replace_table(merged, _snapshot_path(table_path, epoch_id))
        replace_table(loaded.quarantine, f"{quarantine_path}/batch={epoch_id}")

    stream = spark.readStream.schema(EXPORT_SCHEMA).parquet(source_dir)
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed snapshot of the maintained submissions table, without versions."""
    latest = _snapshots(spark, table_path)[-1]
    return read_current(spark, _snapshot_path(table_path, latest)).drop("version")


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path).select("chapter", "topic", F.col("n").cast("bigint").alias("n"))
