"""Names that are probably typing errors of a more frequent name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shorter words must be equal: one typing error makes many of them another real word.
LEAST_LETTERS = 6


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether one inserted, deleted or replaced character or two swapped neighbours turn ``a`` into ``b``."""
    swaps = F.transform(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))))
    edits = F.levenshtein(a, b, 2)
    swapped = F.when((edits == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1), F.array_contains(swaps, b))
    return (edits == 1) | F.coalesce(swapped, F.lit(False))


def alike_words(words: DataFrame) -> DataFrame:
    """All pairs ``(word, alike)`` of different words one typing error apart.

    Such words share a form with at most one character left out, so they meet by equality.
    """
    places = F.sequence(F.lit(1), F.length("word"))
    shorter = F.transform(places, lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))))
    forms = words.where(F.length("word") >= LEAST_LETTERS).select(
        "word", F.explode(F.array_distinct(F.concat(F.array("word"), shorter))).alias("form"))
    pairs = forms.join(forms.withColumnRenamed("word", "alike"), "form").where("word <> alike").select("word", "alike").distinct()
    return pairs.where(one_typing_error(F.col("word"), F.col("alike")))


def misspelt_names(names: DataFrame) -> DataFrame:
    """Each name that has an alike name of more frequent use, with the most frequent one as suggestion.

    ``names`` has one row per use of ``affiliation_key``, words separated by single spaces. Two names are alike if all
    their words are, place by place. A name looks for partners only through its rarest word, the one whose
    variants the fewest names hold at that place, and only among more frequent names. So frequent words such as
    ``HOSPITAL`` bring no pairs together.
    """
    keys = names.groupBy("affiliation_key").agg(F.count(F.lit(1)).alias("n")).withColumn("words", F.split("affiliation_key", " "))
    places = keys.select("affiliation_key", "n", "words", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    held = places.groupBy("size", "place", "word").agg(F.count(F.lit(1)).alias("holders"))
    words = held.select("word").distinct()
    alike = alike_words(words).unionByName(words.select("word", F.col("word").alias("alike")))
    reach = (alike.join(held.withColumnRenamed("word", "alike"), "alike")
             .groupBy("size", "place", "word").agg(F.sum("holders").alias("reach")))
    rarest = (places.join(reach, ["size", "place", "word"]).groupBy("affiliation_key")
              .agg(F.min_by(F.struct("n", "words", "size", "place", "word"), F.struct("reach", "place")).alias("at"))
              .select("affiliation_key", "at.*"))
    others = places.select(F.col("affiliation_key").alias("suggested_key"), F.col("n").alias("suggested_n"),
                           F.col("words").alias("suggested_words"), "size", "place", F.col("word").alias("alike"))
    pairs = rarest.join(alike, "word").join(others, ["size", "place", "alike"]).where("suggested_n > n")
    differing = F.filter(F.arrays_zip("words", "suggested_words"), lambda x: x["words"] != x["suggested_words"])
    long_enough = F.forall("differing", lambda x: (F.length(x["words"]) >= LEAST_LETTERS)
                           & (F.length(x["suggested_words"]) >= LEAST_LETTERS)
                           & one_typing_error(x["words"], x["suggested_words"]))
    suggestion = F.struct((-F.col("suggested_n")).alias("order"), "suggested_key", "suggested_n", F.size("differing").alias("n_errors"))
    return (pairs.withColumn("differing", differing).where(long_enough)
            .groupBy("affiliation_key", "n").agg(F.min(suggestion).alias("best"))
            .select("affiliation_key", "n", "best.suggested_key", "best.suggested_n", "best.n_errors"))
