"""Counts, totals, sets and ordered concatenations over records and presentation lists.

All groupings here aggregate partially on each task before the shuffle, so a hot key (one topic
with a tenth of all works, one code listed many times) costs one partial row per task, not one
row per record, on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.functions import ids
from galley.operators.prepare import recode_category


def topic_counts(submissions: DataFrame) -> DataFrame:
    """Records per ``(chapter, topic)``; NULL chapter and NULL topic are groups of their own."""
    df = submissions if "chapter" in submissions.columns else recode_category(submissions)
    return df.groupBy("chapter", "topic").agg(F.count(F.lit(1)).alias("n"))


def section_totals(submissions: DataFrame, chapters=ids.CHAPTER_ORDER) -> DataFrame:
    """Each listed chapter's record count (0 when empty) and the grand total of all records,
    unmapped ones included, from one scan."""
    df = submissions if "chapter" in submissions.columns else recode_category(submissions)
    sums = df.agg(F.count(F.lit(1)).alias("__all"),
                  *[F.count(F.when(F.col("chapter") == F.lit(c), 1)).alias(f"__c{i}")
                    for i, c in enumerate(chapters)])
    rows = [F.struct(F.lit("chapter").alias("level"), F.lit(c).alias("chapter"),
                     F.col(f"__c{i}").alias("n")) for i, c in enumerate(chapters)]
    rows.append(F.struct(F.lit("total").alias("level"), F.lit(None).cast("string").alias("chapter"),
                         F.col("__all").alias("n")))
    return sums.select(F.inline(F.array(*rows)))


def number_topics(counts: DataFrame) -> DataFrame:
    """Number the topics of each chapter 1, 2, … in Portuguese collation order, ties by code
    points. Works on the per-topic counts, one small row per topic."""
    pairs = counts.where(F.col("chapter").isNotNull() & F.col("topic").isNotNull())
    w = Window.partitionBy("chapter").orderBy(*ids.pt_order(F.col("topic")))
    return pairs.select("chapter", "topic", F.row_number().over(w).cast("int").alias("topic_no"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows; NULL equals NULL."""
    return df.distinct()


def collect_sorted_set(df: DataFrame, key: str, value: str, target: str,
                       drop_nulls: bool = True) -> DataFrame:
    """Per non-NULL key, the sorted distinct values (code-point order). A group with no value
    gives NULL, not an empty array. With ``drop_nulls=False`` a NULL value is kept, last."""
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.collect_set(value).alias("__set"),
        F.max(F.col(value).isNull().cast("int")).alias("__has_null"))
    values = F.array_sort("__set")
    if not drop_nulls:
        values = F.when(F.col("__has_null") == 1,
                        F.concat(values, F.array(F.lit(None).cast("string")))).otherwise(values)
    return grouped.select(key, F.when(F.size(values) > 0, values).alias(target))


def ordered_concat(df: DataFrame, keys: list[str], value: str, order: str, sep: str = ", ",
                   target: str = "joined") -> DataFrame:
    """Per group, the non-NULL values joined by ``sep`` in ``order`` order (NULL if none)."""
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        F.col(order).alias("o"), F.col(value).alias("v")))).alias("__items"))
    joined = F.array_join(F.transform("__items", lambda x: x["v"]), sep)
    return grouped.select(*keys, F.when(F.size(F.filter("__items", lambda x: x["v"].isNotNull())) > 0,
                                        joined).alias(target))


def key_frequency(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-blank value, a blank bucket (NULL or empty) and the total of non-blank rows."""
    blank = F.col(column).isNull() | (F.col(column) == F.lit(""))
    tagged = df.select(F.when(blank, F.lit(None)).otherwise(F.col(column)).alias("panel"),
                       blank.alias("__blank"))
    values = (tagged.where(~F.col("__blank")).groupBy("panel").agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("value").alias("level"), "panel", "n"))
    totals = tagged.agg(F.count(F.when(F.col("__blank"), 1)).alias("b"),
                        F.count(F.when(~F.col("__blank"), 1)).alias("t"))
    summary = totals.select(F.inline(F.array(
        F.struct(F.lit("blank").alias("level"), F.lit(None).cast("string").alias("panel"), F.col("b").alias("n")),
        F.struct(F.lit("total").alias("level"), F.lit(None).cast("string").alias("panel"), F.col("t").alias("n")))))
    return values.unionByName(summary)


def duplicate_profile(lists: dict[str, DataFrame], key: str = "record_id") -> DataFrame:
    """Per list: all rows against distinct non-NULL keys."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys"))
             .select(F.lit(name).alias("list_name"), "n_rows", "n_keys") for name, df in lists.items()]
    return _union(parts)


def key_coverage(records: DataFrame, lists: dict[str, DataFrame], key: str = "record_id") -> DataFrame:
    """Per list, how many distinct record keys also occur in it (semi join; repeats add nothing)."""
    keys = records.select(key).where(F.col(key).isNotNull()).distinct()
    parts = [keys.join(df.select(key).where(F.col(key).isNotNull()), key, "left_semi")
             .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("list_name"), "n")
             for name, df in lists.items()]
    return _union(parts)


def label_by_membership(records: DataFrame, members: DataFrame, key: str = "record_id",
                        yes: str = "Oral", no: str = "Poster", target: str = "label") -> DataFrame:
    """Label each record ``yes`` when its key occurs in ``members`` (any number of times),
    otherwise ``no``. The member keys are de-duplicated first, so rows never multiply."""
    marks = members.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__in", F.lit(True))
    return (records.join(marks, key, "left")
            .withColumn(target, F.when(F.col("__in"), F.lit(yes)).otherwise(F.lit(no)))
            .drop("__in"))


def topic_distribution(labelled: DataFrame, labels=("Oral", "Poster")) -> DataFrame:
    """Per topic, ``'LABEL n'`` parts joined by ``', '`` in label order (labels with no record
    omitted), and the topic's record count."""
    counts = labelled.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count(F.when(F.col("label") == F.lit(l), 1)).alias(f"__n{i}") for i, l in enumerate(labels)])
    parts = [F.when(F.col(f"__n{i}") > 0, F.concat(F.lit(l + " "), F.col(f"__n{i}").cast("string")))
             for i, l in enumerate(labels)]
    return counts.select("topic", F.concat_ws(", ", *parts).alias("summary"), "n_total")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect, input tables registered as views under their own names). Each
# constant states what the operator of the same name returns, for the tests to compare against.

CHAPTER_CASE_SQL = ("CASE modality WHEN 'Aprovado para Apresentação Oral' THEN 'Oral' "
                    "WHEN 'Aprovado para Pôster Impresso' THEN 'Pôster' END")

TOPIC_COUNTS_SQL = f"""
SELECT {CHAPTER_CASE_SQL} AS chapter, topic, count(*) AS n
FROM submissions
GROUP BY ALL
"""

SECTION_TOTALS_SQL = f"""
WITH c AS (SELECT {CHAPTER_CASE_SQL} AS chapter FROM submissions)
SELECT 'chapter' AS level, 'Oral' AS chapter, count(*) FILTER (WHERE chapter = 'Oral') AS n FROM c
UNION ALL
SELECT 'chapter', 'Pôster', count(*) FILTER (WHERE chapter = 'Pôster') FROM c
UNION ALL
SELECT 'total', NULL, count(*) FROM c
"""

NUMBER_TOPICS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT {CHAPTER_CASE_SQL} AS chapter, topic FROM submissions
)
SELECT chapter, topic,
       CAST(row_number() OVER (PARTITION BY chapter ORDER BY topic COLLATE pt, topic) AS INTEGER)
         AS topic_no
FROM pairs
WHERE chapter IS NOT NULL AND topic IS NOT NULL
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM poster_list"

COLLECT_SORTED_SET_SQL = """
SELECT record_id,
       CASE WHEN count(title) > 0 THEN list_sort(list_distinct(list(title))) END AS titles
FROM poster_list
WHERE record_id IS NOT NULL
GROUP BY record_id
"""

KEY_FREQUENCY_SQL = """
SELECT 'value' AS level, panel, count(*) AS n
FROM submissions
WHERE panel IS NOT NULL AND panel <> ''
GROUP BY panel
UNION ALL
SELECT 'blank', NULL, count(*) FILTER (WHERE panel IS NULL OR panel = '') FROM submissions
UNION ALL
SELECT 'total', NULL, count(*) FILTER (WHERE panel IS NOT NULL AND panel <> '') FROM submissions
"""

DUPLICATE_PROFILE_SQL = """
SELECT 'oral_list' AS list_name, count(*) AS n_rows, count(DISTINCT record_id) AS n_keys
FROM oral_list
UNION ALL
SELECT 'poster_list', count(*), count(DISTINCT record_id) FROM poster_list
"""

KEY_COVERAGE_SQL = """
SELECT 'oral_list' AS list_name, count(*) AS n
FROM (SELECT DISTINCT record_id FROM submissions) s
WHERE record_id IN (SELECT record_id FROM oral_list WHERE record_id IS NOT NULL)
UNION ALL
SELECT 'poster_list', count(*)
FROM (SELECT DISTINCT record_id FROM submissions) s
WHERE record_id IN (SELECT record_id FROM poster_list WHERE record_id IS NOT NULL)
"""

LABEL_BY_MEMBERSHIP_SQL = """
SELECT record_id,
       CASE WHEN record_id IN (SELECT record_id FROM oral_list WHERE record_id IS NOT NULL)
            THEN 'Oral' ELSE 'Poster' END AS label
FROM submissions
"""

TOPIC_DISTRIBUTION_SQL = """
WITH labelled AS (
  SELECT topic,
         CASE WHEN record_id IN (SELECT record_id FROM oral_list WHERE record_id IS NOT NULL)
              THEN 'Oral' ELSE 'Poster' END AS label
  FROM submissions
), counts AS (
  SELECT topic, count(*) AS n_total,
         count(*) FILTER (WHERE label = 'Oral') AS n_oral,
         count(*) FILTER (WHERE label = 'Poster') AS n_poster
  FROM labelled
  GROUP BY topic
)
SELECT topic,
       concat_ws(', ', CASE WHEN n_oral > 0 THEN 'Oral ' || n_oral END,
                       CASE WHEN n_poster > 0 THEN 'Poster ' || n_poster END) AS summary,
       n_total
FROM counts
"""
