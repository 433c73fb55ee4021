"""Abstracts as titled sections, and submissions completed from the presentation lists."""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.functions import text
from galley.sources.tables import LIST_COLUMNS, SUBMISSION_COLUMNS

_WORD = r"[^\W\d_]+"
# A heading candidate: up to four words before a colon, at the start of a line or sentence.
CANDIDATE = re.compile(rf"(?:\A|[\n\r]|[.!?](?=\s))\s*({_WORD}(?:[ /-]{_WORD}){{0,3}}):")

# A candidate is a heading if at least one in this many abstracts uses it.
ABSTRACTS_PER_HEADING = 1000


@F.pandas_udf(T.ArrayType(T.StructType().add("at", T.IntegerType()).add("heading", T.StringType())))
def heading_candidates(texts: pd.Series) -> pd.Series:
    """Places (from 1, in code points) and words of all heading candidates; Spark has no function for match positions."""
    return texts.map(lambda t: [(m.start(1) + 1, m[1]) for m in CANDIDATE.finditer(t)] if t else [])


def structured_abstracts(submissions: DataFrame) -> DataFrame:
    """Every abstract cut at the headings that authors really use.

    Heading, colon and body of all sections in order give the abstract back. Only headings in use by one in
    a thousand abstracts are kept as a list, so its length has a bound that doesn't depend on the table's size.
    """
    found = submissions.where("abstract IS NOT NULL").select(
        "record_id", "abstract", heading_candidates("abstract").alias("found"))
    keys = F.array_distinct(F.transform("found", lambda c: text.fold(c["heading"])))
    least = found.count() / ABSTRACTS_PER_HEADING
    in_use = [r.key for r in found.select(F.explode(keys).alias("key")).groupBy("key").count()
              .where(F.col("count") >= least).collect()]
    cuts = F.filter("found", lambda c: text.fold(c["heading"]).isin(in_use)) if in_use else F.slice("found", 1, 0)
    opening = F.array(F.struct(F.lit(1).alias("at"), F.lit(None).cast("string").alias("heading")))
    starts = F.when(F.get(cuts, F.lit(0))["at"] == 1, cuts).otherwise(F.concat(opening, cuts))
    cut = found.where("abstract <> ''").select("record_id", "abstract", starts.alias("starts"))
    ends = F.concat(F.transform(F.slice("starts", F.lit(2), F.size("starts")), lambda c: c["at"]),
                    F.array(F.length("abstract") + 1))
    parts = cut.withColumn("ends", ends).select("record_id", "abstract", F.posexplode(F.arrays_zip("starts", "ends")))
    heading, at = F.col("col.starts.heading"), F.col("col.starts.at")
    begin = F.when(heading.isNull(), at).otherwise(at + F.length(heading) + 1)
    return parts.select("record_id", (F.col("pos") + 1).alias("seq"), heading.alias("heading"),
                        text.fold(heading).alias("heading_key"),
                        F.substring("abstract", begin, F.col("col.ends") - begin).alias("body"))


def complete_submissions(submissions: DataFrame, lists: list[DataFrame], withdrawals: DataFrame) -> DataFrame:
    """The submissions with missing values and missing works taken from the presentation lists.

    Of a record's list rows, the most frequent value of each column counts, ties going to the first by code
    points. Records that only the lists name are added unless they were withdrawn. ``source`` and ``filled``
    tell what came from where.
    """
    fields = [c for c in LIST_COLUMNS if c != "record_id"]
    listed = (reduce(DataFrame.unionByName, [rows.select(*LIST_COLUMNS) for rows in lists]).where("record_id IS NOT NULL")
              .groupBy("record_id").agg(F.struct(*[F.mode(c, True).alias(c) for c in fields]).alias("listed")))
    own = submissions.select(*SUBMISSION_COLUMNS, F.lit("submissions").alias("source"))
    both = own.join(listed, "record_id", "full_outer")
    withdrawn = withdrawals.select(F.col("record_id").alias("withdrawn_id")).distinct()
    kept = both.join(withdrawn, F.col("source").isNull() & (F.col("record_id") == F.col("withdrawn_id")), "left_anti")
    from_lists = [F.when(F.col(c).isNull() & F.col(f"listed.{c}").isNotNull(), F.lit(c)) for c in fields]
    return kept.select(*[F.coalesce(c, f"listed.{c}").alias(c) if c in fields else c for c in SUBMISSION_COLUMNS],
                       F.coalesce("source", F.lit("lists")).alias("source"),
                       F.array_compact(F.array(*from_lists)).alias("filled"))
