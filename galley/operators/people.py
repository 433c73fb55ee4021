"""People across works: one entry per author in the index, and presenters booked twice at one time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.functions import names, text
from galley.operators.audits import slot_minutes
from galley.session import checkpoint_root

# A presentation without a stated end lasts this many minutes.
DEFAULT_MINUTES = 60


def _given_names(key: Column) -> Column:
    """Folded words after the surname, particles included."""
    return F.filter(F.split(text.fold(F.substring_index(key, ",", -1)), r"(?U)\s+"), lambda w: w != "")


def _without_particles(key: Column) -> Column:
    words = F.filter(F.split(F.substring_index(key, ",", -1), r"(?U)\s+"), lambda w: w != "")
    kept = F.filter(words, lambda w: ~F.upper(w).isin("DE", "DA", "DO", "DOS", "DAS") & (w != "e"))
    return F.transform(kept, text.fold)


def merge_author_keys(full_names: DataFrame) -> DataFrame:
    """Which author index keys mean one person, with the evidence.

    ``full_names`` has one row per author entry, from any edition. Keys that differ by case, accents or particles
    merge. A key with initials joins the spelt-out key that fits it if exactly one does: ``LIMA, Ana B.`` stays
    alone when both ``Ana Beatriz`` and ``Ana Bruna`` exist. Everything after the first count works on distinct
    keys. A spelt-out key is offered under each pattern of initials in use for its surname, so the two meet by
    equality and a frequent surname is never compared pair by pair.
    """
    checkpoint_root(full_names.sparkSession)
    keys = (full_names.where("full_name <> ''").select(names.index_name(F.col("full_name")).alias("index_name"))
            .groupBy("index_name").agg(F.count(F.lit(1)).alias("n")))
    key = text.nfc(F.col("index_name"))
    surname = text.fold(F.regexp_replace("key", r"(?s),[^,]*\z", ""))
    forms = keys.withColumn("key", key).select(
        "index_name", "n", F.struct(surname.alias("surname"), _without_particles(F.col("key")).alias("given")).alias("form"),
        F.struct(surname.alias("surname"), _given_names(F.col("key")).alias("given")).alias("folded")).checkpoint()

    initial = F.transform("form.given", lambda w: w.rlike(r"^\p{L}\z"))
    first_letters = F.transform("form.given", lambda w: F.substring(w, 1, 1))
    people = forms.select("form").distinct().select(
        "form", initial.alias("short"), F.struct("form.surname", first_letters.alias("letters")).alias("family"))
    shortened = people.where(F.exists("short", lambda s: s))
    patterns = shortened.select("family", "short").distinct()
    spelt_out = people.where(~F.exists("short", lambda s: s)).select("family", "form")
    cut = F.transform(F.arrays_zip("form.given", "short"),
                      lambda x: F.when(x["short"], F.substring(x["given"], 1, 1)).otherwise(x["given"]))
    matches = (spelt_out.join(patterns, "family")
               .groupBy(F.struct("form.surname", cut.alias("given")).alias("form"))
               .agg(F.count(F.lit(1)).alias("n_fitting"), F.min("form").alias("person")).where("n_fitting = 1"))

    grouped = (forms.join(matches, "form", "left")
               .withColumn("person", F.coalesce("person", "form")))
    best = Window.partitionBy("person").orderBy(F.desc("n"), "index_name")
    chosen = F.first(F.struct("index_name", "folded", "form")).over(best)
    evidence = (F.when(F.col("index_name") == F.col("best.index_name"), "none")
                .when(F.col("folded") == F.col("best.folded"), "accents")
                .when(F.col("form") == F.col("best.form"), "particle").otherwise("initial"))
    return grouped.withColumn("best", chosen).select(
        "index_name", F.col("best.index_name").alias("canonical_name"), evidence.alias("evidence"), "n")


def slot_end(slot: Column) -> Column:
    """Minutes after midnight at which a slot like ``16:30 - 17:00`` ends; an hour after its start if it names no later time."""
    time = r"[0-9]{1,2}(?:[:h][0-9]{2})?"
    second = F.regexp_extract(slot, rf"^{time} *h? *- *h? *({time})", 1)
    start, end = slot_minutes(slot), slot_minutes(second)
    return F.when(end > start, end).otherwise(start + DEFAULT_MINUTES)


def presenter_double_bookings(submissions: DataFrame) -> DataFrame:
    """Per presenter and day, the groups of works whose times overlap, directly or through others.

    Works at the same time are gathered first, so the pass over a day's slots in time order sees each distinct
    slot once, however many works share it.
    """
    slot = F.col("time_slot")
    presenter = text.collapse_space(text.fold(F.col("presenter")))
    slots = (submissions.select(presenter.alias("presenter_key"), "presented_on", slot_minutes(slot).alias("starts_at"),
                                slot_end(slot).alias("ends_at"), "record_id")
             .where("presenter_key <> '' AND presented_on IS NOT NULL AND starts_at IS NOT NULL")
             .groupBy("presenter_key", "presented_on", "starts_at", "ends_at")
             .agg(F.collect_set("record_id").alias("records")))
    day = Window.partitionBy("presenter_key", "presented_on").orderBy("starts_at", "ends_at")
    busy_until = F.max("ends_at").over(day.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("starts_at") >= busy_until, F.lit(True)).cast("int")
    return (slots.withColumn("apart", apart).withColumn("part", F.sum("apart").over(day))
            .groupBy("presenter_key", "presented_on", "part")
            .agg(F.min("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("records")))).alias("record_ids"))
            .where(F.size("record_ids") > 1).drop("part"))
