"""Applying delivered export rows and withdrawal notices to the submissions table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.sources.tables import SUBMISSION_COLUMNS, SUBMISSION_SCHEMA

# What decides between two deliveries of a record: the later export, arrival, file name and row wins.
VERSION_SCHEMA = "struct<src:int,exported_at:timestamp,received_at:timestamp,file_name:string,row_no:int>"


def versioned(df: DataFrame, delivered: bool) -> DataFrame:
    """Submission rows with the version that decides which copy of a record wins: a delivered
    row beats the stored one, then the later export, arrival, file name and row number win."""
    fields = ("exported_at", "received_at", "file_name", "row_no")
    version = F.struct(F.lit(int(delivered)), *[F.col(c) if delivered else F.lit(None) for c in fields])
    return df.select(*SUBMISSION_COLUMNS, version.cast(VERSION_SCHEMA).alias("version"))


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per record: the copy with the greatest version, whole (NULLs included).

    ``max_by`` aggregates partially on each task, so repeated deliveries of a record cost one
    partial row per task in the shuffle.
    """
    payload = F.struct(*SUBMISSION_COLUMNS, "version")
    best = rows.groupBy("record_id").agg(F.max_by(payload, F.col("version")).alias("__w"))
    return best.select(*[F.col(f"__w.{c}").alias(c) for c in SUBMISSION_COLUMNS],
                       F.col("__w.version").alias("version"))


def merge_export_batches(submissions: DataFrame, delivered: DataFrame, keep_version: bool = False) -> DataFrame:
    """Upsert valid delivered rows into the submissions by record code, newest export winning.

    The delivery is reduced to one row per record first; stored records only meet its codes, so they
    keep their place when the delivery is small enough to broadcast. Arrival order does not matter and
    applying the same files again changes nothing: the result depends only on the set of rows.
    """
    newest = newest_versions(versioned(delivered, True))
    untouched = versioned(submissions, False).join(newest.select("record_id"), "record_id", "left_anti")
    merged = untouched.unionByName(newest)
    return merged if keep_version else merged.drop("version")


def retract_withdrawn(submissions: DataFrame, delivered: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The merged submissions without withdrawn works.

    A notice withdraws a work unless the delivery that the work's row comes from was exported after
    it. Only the last notice of a record counts, so repeated notices act as one.
    """
    last = withdrawals.groupBy("record_id").agg(F.max("withdrawn_at").alias("withdrawn_at"))
    back = F.col("version.exported_at") > F.col("withdrawn_at")
    return (merge_export_batches(submissions, delivered, keep_version=True).join(last, "record_id", "left")
            .where(F.col("withdrawn_at").isNull() | F.coalesce(back, F.lit(False)))
            .select(*SUBMISSION_COLUMNS))


def change_log(submissions: DataFrame, delivered: DataFrame) -> DataFrame:
    """What each delivery changed: one row per record, delivery and field whose value differs from
    the state before it, numbered per record in export order.

    The state before a record's first delivery is its stored row, or nothing. Stored rows of records
    that no delivery names are left out before anything is sorted.
    """
    touched = submissions.join(delivered.select("record_id"), "record_id", "left_semi")
    states = versioned(touched, False).unionByName(versioned(delivered, True))
    history = Window.partitionBy("record_id").orderBy("version")
    fields = [f.name for f in SUBMISSION_SCHEMA if f.name != "record_id"]

    def change(field: str) -> Column:
        return F.struct(F.lit(field).alias("field"), F.col(f"before.{field}").cast("string").alias("old_value"),
                        F.col(field).cast("string").alias("new_value"))

    steps = states.withColumn("before", F.lag(F.struct(*fields)).over(history)).where("version.src = 1")
    changes = (steps.select("record_id", "version", F.posexplode(F.array(*map(change, fields))).alias("place", "c"))
               .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))))
    seq = F.row_number().over(Window.partitionBy("record_id").orderBy("version", "place")).cast("bigint")
    return changes.select("record_id", seq.alias("seq"), "version.exported_at", "c.field", "c.old_value",
                          "c.new_value", "version.file_name", "version.row_no").select(
        "record_id", "seq", "exported_at", "file_name", "row_no", "field", "old_value", "new_value")


def submission_history(submissions: DataFrame, delivered: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Every state of each submission with its period of validity.

    At any time, a record has the state that :func:`retract_withdrawn` would give it from the deliveries exported and
    the notices effective up to then. ``valid_from`` is NULL for a state without a beginning, ``valid_to`` for
    one without an end. Records that no delivery or notice names have one period and meet no shuffle of their own.
    """
    state = F.struct(*SUBMISSION_COLUMNS)
    newest = versioned(delivered, True).groupBy("record_id", F.col("version.exported_at").alias("valid_from")).agg(
        F.max_by(state, "version").alias("delivered"))
    notices = withdrawals.where("record_id IS NOT NULL").select(
        "record_id", F.col("withdrawn_at").alias("valid_from"), F.col("withdrawn_at").alias("notice")).distinct()
    events = newest.join(notices, ["record_id", "valid_from"], "full_outer").withColumn(
        "exported_at", F.when(F.col("delivered").isNotNull(), F.col("valid_from")))
    named = events.select("record_id").distinct()
    stored = submissions.select(*SUBMISSION_COLUMNS)
    first = stored.join(named, "record_id", "left_semi").select("record_id", state.alias("delivered"))

    time = Window.partitionBy("record_id").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest, notice, exported = (F.last(c, ignorenulls=True).over(so_far) for c in ("delivered", "notice", "exported_at"))
    present = notice.isNull() | F.coalesce(exported > notice, F.lit(False))
    states = (first.unionByName(events, allowMissingColumns=True)
              .select("record_id", "valid_from", F.when(present, latest).alias("state"))
              .withColumn("same", F.col("state").eqNullSafe(F.lag("state").over(time)))
              .where("NOT same")
              .withColumn("valid_to", F.lead("valid_from").over(time))
              .where("state IS NOT NULL")
              .withColumn("version", F.row_number().over(time)))
    fields = [c for c in SUBMISSION_COLUMNS if c != "record_id"]
    unnamed = stored.join(named, "record_id", "left_anti").select(
        "record_id", F.lit(1).alias("version"), *[F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")], *fields)
    return unnamed.unionByName(states.select("record_id", "version", "valid_from", "valid_to",
                                             *[F.col(f"state.{c}").alias(c) for c in fields]))


def submissions_as_of(history: DataFrame, moment) -> DataFrame:
    """The submissions as they stood at ``moment``, from the table that :func:`submission_history` gives."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select(*SUBMISSION_COLUMNS)
