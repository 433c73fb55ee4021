"""Record preparation: chapters, markup, public identifiers and key checks.

Every operator takes and returns a DataFrame. Only :func:`assign_public_ids` moves rows between
tasks, and only the rows that have no panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.functions import ids, text
from galley.operators.ordering import global_row_number


class CheckFailed(RuntimeError):
    """A strict-mode data check found offending rows."""


def recode_category(df: DataFrame, source: str = "modality", target: str = "chapter",
                    mapping: dict[str, str] | None = None) -> DataFrame:
    """Add the chapter of each approval label (exact match; anything else is NULL)."""
    return df.withColumn(target, ids.recode_chapter(F.col(source), mapping))


def filter_chapter(df: DataFrame, chapter: str, column: str = "chapter") -> DataFrame:
    """Keep the rows of one chapter; the chapter is derived from ``modality`` when absent.
    Rows with no chapter never pass."""
    if column not in df.columns:
        df = recode_category(df, target=column)
    return df.where(F.col(column) == F.lit(chapter))


def lookup_records(records: DataFrame, codes: DataFrame, key: str = "record_id") -> DataFrame:
    """Fetch the records whose key is among ``codes``; unknown and repeated codes add nothing.

    A left semi join: each record is kept at most once, whatever the number of requests.
    """
    wanted = codes.select(key).where(F.col(key).isNotNull())
    return records.join(wanted, key, "left_semi")


def escape_markup(df: DataFrame, source: str = "abstract", target: str = "abstract_xml") -> DataFrame:
    """Escape ``&``, ``<`` and ``>`` without double-escaping existing entities."""
    return df.withColumn(target, text.escape_markup(F.col(source)))


def highlight_headings(df: DataFrame, column: str = "abstract_xml",
                       phrases=text.HEADING_PHRASES) -> DataFrame:
    """Wrap structured-abstract headings followed by a colon in a highlight span."""
    return df.withColumn(column, text.highlight_headings(F.col(column), phrases))


def validate_markup(df: DataFrame, column: str = "abstract_xml",
                    target: str = "well_formed", strict: bool = False) -> DataFrame:
    """Flag values that are not well-formed XML content; in strict mode fail on any."""
    out = df.withColumn(target, text.is_well_formed_content(F.col(column)))
    if strict:
        bad = out.where(~F.col(target)).limit(1).count()
        if bad:
            raise CheckFailed(f"{column}: values that are not well-formed XML content")
    return out


def assign_public_ids(df: DataFrame, panel: str = "panel", key: str = "record_id",
                      target: str = "pub_id") -> DataFrame:
    """Give every record its public identifier.

    A record with a panel gets ``PO`` + no-break space + the panel padded to 4 characters. A
    record without one gets ``TL`` + no-break space + its rank by key among all such records,
    padded to 2 digits; neither is ever truncated. Posters keep their partitioning and need no
    exchange. Talks are ranked on their keys alone and meet their rank in a join, so columns that
    nobody reads are never moved or stored. Talks that share a key share its lowest rank; a talk
    without a key gets no identifier.
    """
    posters = df.where(F.col(panel).isNotNull()).withColumn(target, ids.poster_pub_id(F.col(panel)))
    talks = df.where(F.col(panel).isNull())
    ranks = (global_row_number(talks.select(key), [F.col(key).asc()], name="__rank")
             .groupBy(key).agg(F.min("__rank").alias("__rank")))
    talks = talks.join(ranks, key, "left").withColumn(target, ids.talk_pub_id(F.col("__rank"))).drop("__rank")
    return posters.unionByName(talks)


def identify_records(submissions: DataFrame) -> DataFrame:
    """Submissions with their chapter and public identifier, all other columns untouched."""
    return assign_public_ids(recode_category(submissions))


def with_markup(df: DataFrame, phrases=text.HEADING_PHRASES) -> DataFrame:
    """Add the abstract's markup unless the table already holds it. Escaping comes before
    highlighting, or the inserted spans would be escaped."""
    if "abstract_xml" in df.columns:
        return df
    return highlight_headings(escape_markup(df), phrases=phrases)


def unique_key_check(df: DataFrame, keys: dict[str, Column], strict: bool = False) -> DataFrame:
    """Report key values held by more than one row: ``(key_name, key_value, n)``.

    Values are compared as text; NULL never conflicts. Partial aggregation keeps the shuffle to
    one row per distinct value and task.
    """
    parts = []
    for name, col in keys.items():
        value = col.cast("string")
        parts.append(df.select(value.alias("key_value")).where(F.col("key_value").isNotNull())
                     .groupBy("key_value").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1)
                     .select(F.lit(name).alias("key_name"), "key_value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if strict and out.limit(1).count():
        raise CheckFailed("repeated key values: " + ", ".join(keys))
    return out


def update_from(df: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """Set ``column`` from a keyed table of updates; rows without an update keep their value.

    ``updates`` must hold at most one row per key. A matched update replaces the value even
    when it is NULL. Updates for absent keys are ignored, so no row is added or lost.
    """
    upd = updates.select(key, F.col(column).alias("__new"), F.lit(True).alias("__hit"))
    joined = df.join(upd, key, "left")
    return (joined.withColumn(column, F.when(F.col("__hit"), F.col("__new")).otherwise(F.col(column)))
            .drop("__new", "__hit"))


def first_value_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """One update per key: the smallest value in code-point order, NULL only if all are NULL.

    ``min`` ignores NULLs and aggregates partially on each task before the shuffle.
    """
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(column).alias(column)))


PREPARED_COLUMNS = (
    "record_id", "title", "abstract_xml", "topic", "modality", "chapter", "panel", "pub_id",
    "well_formed", "presented_on", "time_slot", "room", "presenter", "responsible", "email",
    "phones", "city", "state", "country", "authors",
)


def prepare_submissions(submissions: DataFrame, phrases=text.HEADING_PHRASES) -> DataFrame:
    """The prepared table: abstract markup (escaped, then highlighted), chapter, public
    identifier and well-formedness flag, with every other column kept."""
    return validate_markup(with_markup(identify_records(submissions), phrases)).select(*PREPARED_COLUMNS)


def prepared_key_check(prepared: DataFrame, strict: bool = False) -> DataFrame:
    """Repeated record codes and public identifiers of a prepared table."""
    return unique_key_check(prepared, {"record_id": F.col("record_id"), "pub_id": F.col("pub_id")},
                            strict=strict)


# Reference SQL (DuckDB dialect, input tables registered as views under their own names).

RECODE_CATEGORY_SQL = """
SELECT record_id, modality,
       CASE modality WHEN 'Aprovado para Apresentação Oral' THEN 'Oral'
                     WHEN 'Aprovado para Pôster Impresso' THEN 'Pôster' END AS chapter
FROM submissions
"""

FILTER_POSTER_CHAPTER_SQL = """
SELECT record_id, topic, panel
FROM submissions
WHERE modality = 'Aprovado para Pôster Impresso'
"""

LOOKUP_ORAL_LISTED_SQL = """
SELECT *
FROM submissions
WHERE record_id IN (SELECT record_id FROM oral_list WHERE record_id IS NOT NULL)
"""

UPDATE_TOPIC_FROM_POSTER_LIST_SQL = """
WITH updates AS (
  SELECT record_id, min(topic) AS topic
  FROM poster_list
  WHERE record_id IS NOT NULL
  GROUP BY record_id
)
SELECT s.record_id, CASE WHEN u.record_id IS NOT NULL THEN u.topic ELSE s.topic END AS topic
FROM submissions s LEFT JOIN updates u ON s.record_id = u.record_id
"""

PUBLIC_IDS_SQL = """
WITH ranked AS (
  SELECT record_id, panel,
         CAST(row_number() OVER (PARTITION BY panel IS NULL ORDER BY record_id) AS VARCHAR) AS r
  FROM submissions
)
SELECT record_id, panel,
       CASE WHEN panel IS NULL
            THEN 'TL' || chr(160) || CASE WHEN length(r) >= 2 THEN r ELSE lpad(r, 2, '0') END
            ELSE 'PO' || chr(160) || CASE WHEN length(panel) >= 4 THEN panel ELSE lpad(panel, 4, '0') END
       END AS pub_id
FROM ranked
"""

UNIQUE_KEY_CHECK_SQL = f"""
WITH ids AS ({PUBLIC_IDS_SQL})
SELECT 'record_id' AS key_name, CAST(record_id AS VARCHAR) AS key_value, count(*) AS n
FROM submissions
GROUP BY record_id
HAVING count(*) > 1
UNION ALL
SELECT 'pub_id', pub_id, count(*)
FROM ids
WHERE pub_id IS NOT NULL
GROUP BY pub_id
HAVING count(*) > 1
"""
