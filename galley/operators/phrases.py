"""The subject index: characteristic phrases of titles and abstracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.functions import text
from galley.session import work_dir
from galley.sources.storage import store_table

MOST_WORDS = 4
LEAST_RECORDS = 5
LEAST_SCORE = 0.3

# Characters whose phrases one task counts at a time in memory.
CHARACTERS_PER_TASK = 2_000_000

# A number without a letter, or anything but letters, digits, white space and hyphens, separates phrases.
_BREAK = r"(?U)(?<![\p{L}\p{Nd}])\p{Nd}+(?![\p{L}\p{Nd}])|[^\p{L}\p{Nd}\s\-‐‑]"


def _runs(words: Column) -> Column:
    """Every run of one to four of the words, joined by spaces."""
    of_size = lambda size: F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, F.lit(size)), " "))).otherwise(
        F.array().cast("array<string>"))
    return F.flatten(F.array(*map(of_size, range(1, MOST_WORDS + 1))))


def record_phrases(submissions: DataFrame) -> DataFrame:
    """``(record_id, phrases)``: every run of one to four words of a record, sorted, once for each place where it stands."""
    length = F.coalesce(F.length("title"), F.lit(0)) + F.coalesce(F.length("abstract"), F.lit(0))
    tasks = -(-(submissions.agg(F.sum(length)).first()[0] or 1) // CHARACTERS_PER_TASK)
    # The bar between title and abstract separates phrases.
    both = submissions.select("record_id", F.concat_ws(" | ", "title", "abstract").alias("text")).repartition(tasks, "record_id")
    parts = F.filter(F.split(F.lower(text.nfc("text")), _BREAK), lambda part: part.rlike(r"\p{L}"))
    words = F.transform(parts, lambda part: F.filter(F.split(part, r"(?U)[\s\-‐‑]+"), lambda w: w != ""))
    return both.select("record_id", F.sort_array(F.flatten(F.transform(words, _runs))).alias("phrases"))


def subject_phrases(records: DataFrame) -> DataFrame:
    """``(phrase, score)`` of the phrases that belong into the subject index.

    The score is the normalised pointwise mutual information of the two parts at the phrase's weakest joint: 1 if
    they only occur together, 0 if they meet by chance. A phrase is left out if a longer one holds it at every
    place where it occurs.

    Most phrases occur once. They are counted in one exchange, to which each task sends a phrase once, and only those
    in enough records are stored: every part of such a phrase is in as many records.
    """
    folder = work_dir(records.sparkSession, "subject-phrases")
    # Phrases are sorted, so a phrase is new to its record where it differs from the one before.
    places = F.zip_with("phrases", F.concat(F.array(F.lit(None).cast("string")), "phrases"),
                        lambda phrase, before: F.struct(phrase.alias("phrase"), (~phrase.eqNullSafe(before)).alias("new")))
    counted = (records.select(F.inline_outer(places)).where("phrase IS NOT NULL").groupBy("phrase")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("new").alias("n_records"))
               .withColumn("size", F.size(F.split("phrase", " "))))
    totals = store_table(counted.where((F.col("n_records") >= LEAST_RECORDS) | (F.col("size") == 1)), f"{folder}/totals")
    n_words = totals.where("size = 1").agg(F.sum("n")).first()[0]
    share = {c: F.col(c) / F.lit(float(n_words or 1)) for c in ("n", "n_left", "n_right")}
    words = F.split("phrase", " ")
    joints = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda i: F.struct(
        F.array_join(F.slice(words, F.lit(1), i), " ").alias("left"),
        F.array_join(F.slice(words, i + 1, F.col("size")), " ").alias("right")))
    common = totals.where((F.col("size") > 1) & (F.col("n_records") >= LEAST_RECORDS)).select(
        "phrase", "size", "n", F.explode(joints).alias("joint"))
    counts = totals.select(F.col("phrase").alias("part"), F.col("n").alias("n_part"))
    for side in ("left", "right"):
        common = common.join(counts.withColumnsRenamed({"part": side, "n_part": f"n_{side}"}),
                             F.col(f"joint.{side}") == F.col(side)).drop(side)
    score = F.ln(share["n"] / (share["n_left"] * share["n_right"])) / -F.ln(share["n"])
    qualified = store_table(common.groupBy("phrase", "size", "n").agg(F.min(score).alias("score"))
                            .where(F.col("score") >= LEAST_SCORE), f"{folder}/qualified")

    def inner(size: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.col("size") - size + 1)
        held = F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(size)), " "))
        return qualified.where(F.col("size") > size).select(F.explode(held).alias("phrase"), "n")

    longer = reduce(DataFrame.union, map(inner, range(2, MOST_WORDS)))
    return store_table(qualified.join(longer, ["phrase", "n"], "left_anti").select("phrase", "score"), f"{folder}/chosen")


def subject_index(submissions: DataFrame) -> DataFrame:
    """Each index phrase with the records that use it: ``(phrase, record_id, n, score)``.

    The texts are read once for the totals and once for the places of the phrases chosen, which are few.
    """
    records = record_phrases(submissions)
    chosen = subject_phrases(records)
    uses = records.select("record_id", F.explode_outer("phrases").alias("phrase"))
    return uses.join(chosen, "phrase").groupBy("phrase", "record_id", "score").agg(F.count(F.lit(1)).alias("n"))
