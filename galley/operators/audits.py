"""Data-quality audits over submissions, presentation lists and count sheets.

These reports say what a proofreader needs to fix before publishing: repeated or conflicting
list rows, records missing from one source, bad e-mails, stray control characters, headings,
room clashes. Each is a relational job (groupings, semi and anti joins) over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.functions import ids, text
from galley.operators.aggregates import _union
from galley.operators.ordering import global_row_number
from galley.operators.prepare import recode_category
from galley.sources.tables import LIST_COLUMNS, SUBMISSION_COLUMNS

LIST_CONTENT = [c for c in LIST_COLUMNS if c != "record_id"]


def list_versions(lists: dict[str, DataFrame], key: str = "record_id") -> DataFrame:
    """The different rows of each list with their number of copies ``n``. Most copies are equal and close together,
    so tasks merge them before anything is shuffled."""
    rows = _union([df.select(F.lit(name).alias("list_name"), key, *LIST_CONTENT) for name, df in lists.items()])
    return rows.groupBy("list_name", key, *LIST_CONTENT).agg(F.count(F.lit(1)).alias("n"))


def conflicting_duplicates(lists: dict[str, DataFrame], key: str = "record_id") -> DataFrame:
    """Per list, keys whose repeated rows disagree: row count, distinct versions of the content
    (NULL equal to NULL) and whether the titles differ."""
    untitled = F.count_if(F.col("title").isNull())
    return (list_versions(lists, key).where(F.col(key).isNotNull()).groupBy("list_name", key)
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 ((F.min("title") != F.max("title")) | ((untitled > 0) & (F.count("title") > 0))).alias("differs"))
            .where(F.col("n_versions") > 1)
            .select("list_name", key, "n_rows", "n_versions", F.coalesce("differs", F.lit(False)).alias("title_differs")))


def control_char_audit(df: DataFrame, column: str = "abstract") -> DataFrame:
    """Rows whose text holds stray control characters: their count and a cleaned copy with each
    replaced by a space."""
    n = text.stray_control_count(F.col(column))
    return (df.select("record_id", n.alias("n_bad"),
                      text.replace_stray_controls(F.col(column)).alias("cleaned"))
            .where(F.col("n_bad") > 0))


# First heading-like token of an abstract: a run of non-space, non-punctuation characters ending
# in a colon, or two or more ASCII capitals.
HEADING_TOKEN_PATTERN = r"[^ \t\n\x0B\f\r:,;.]+:|[A-Z]{2,}"


def heading_frequency(df: DataFrame, column: str = "abstract") -> DataFrame:
    """Count the first heading-like token of each text; rank by count, then token."""
    first = F.regexp_substr(F.col(column), F.lit(HEADING_TOKEN_PATTERN))
    counts = (df.select(first.alias("token")).where(F.col("token").isNotNull())
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return global_row_number(counts, [F.col("n").desc(), F.col("token").asc()], name="rank",
                             cast="int").select("token", "n", "rank")


def list_modality_mismatch(submissions: DataFrame, lists: dict[str, DataFrame],
                           list_chapters: dict[str, str], key: str = "record_id") -> DataFrame:
    """Listed records whose submission is not of the list's chapter (NULL chapter included)."""
    subs = recode_category(submissions).select(key, "chapter", "modality")
    keys = {name: df.select(key).where(F.col(key).isNotNull()).distinct() for name, df in lists.items()}
    parts = []
    for name, listed in keys.items():
        others = [k for n, k in keys.items() if n != name]
        marked = listed
        if others:
            other_keys = _union(others).distinct().withColumn("__other", F.lit(True))
            marked = listed.join(other_keys, key, "left")
        else:
            marked = listed.withColumn("__other", F.lit(False))
        joined = marked.join(subs, key)
        own = F.lit(list_chapters[name])
        parts.append(joined.where(F.col("chapter").isNull() | (F.col("chapter") != own)).select(
            F.lit(name).alias("list_name"), key, "chapter", "modality",
            F.coalesce(F.col("__other"), F.lit(False)).alias("in_both")))
    return _union(parts)


def list_submission_mismatch(submissions: DataFrame, lists: dict[str, DataFrame],
                             key: str = "record_id") -> DataFrame:
    """Per list, code and column: how many list rows differ from the submission (NULL-safe)."""
    subs = submissions.select(key, *[F.col(c).alias(f"__s_{c}") for c in LIST_CONTENT])
    parts = []
    for name, df in lists.items():
        joined = df.where(F.col(key).isNotNull()).join(subs, key)
        diffs = joined.groupBy(key).agg(*[
            F.count(F.when(~F.col(c).eqNullSafe(F.col(f"__s_{c}")), 1)).alias(c) for c in LIST_CONTENT])
        stacked = diffs.select(key, F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in LIST_CONTENT])))
        parts.append(stacked.where(F.col("n_rows") > 0).select(
            F.lit(name).alias("list_name"), key, "column_name", "n_rows"))
    return _union(parts)


def orphan_list_records(submissions: DataFrame, lists: dict[str, DataFrame],
                        key: str = "record_id") -> DataFrame:
    """List codes absent from submissions (with their row count) and submissions listed nowhere."""
    subs = submissions.select(key)
    parts = []
    for name, df in lists.items():
        counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.join(subs, key, "left_anti").select(
            F.lit("not_submitted").alias("kind"), F.lit(name).alias("list_name"), key, "n_rows"))
    listed = _union([df.select(key).where(F.col(key).isNotNull()) for df in lists.values()])
    parts.append(subs.join(listed, key, "left_anti").select(
        F.lit("unlisted").alias("kind"), F.lit(None).cast("string").alias("list_name"), key,
        F.lit(0).cast("bigint").alias("n_rows")))
    return _union(parts)


def panel_count_reconciliation(panel_counts: DataFrame, panel_frequency: DataFrame,
                               blank_label: str = "(em branco)", total_label: str = "Total") -> DataFrame:
    """Compare the count sheets with the panels present in the data, panel by panel."""
    sheet = (panel_counts.where(~F.col("panel").isin(blank_label, total_label))
             .groupBy("panel").agg(F.sum("n").cast("bigint").alias("sheet_n"), F.lit(True).alias("__s")))
    data = (panel_frequency.where(F.col("level") == "value")
            .select("panel", F.col("n").alias("actual_n"), F.lit(True).alias("__d")))
    joined = sheet.join(data, "panel", "full_outer")
    status = (F.when(F.col("__s").isNull(), F.lit("not_in_sheet"))
              .when(F.col("__d").isNull(), F.lit("not_in_data"))
              .when(F.col("sheet_n").eqNullSafe(F.col("actual_n")), F.lit("match"))
              .otherwise(F.lit("count_differs")))
    return joined.select("panel", "sheet_n", "actual_n", status.alias("status"))


def sheet_total_check(panel_counts: DataFrame, blank_label: str = "(em branco)",
                      total_label: str = "Total") -> DataFrame:
    """Per sheet, the typed total against the sum of its panel counts."""
    per_sheet = panel_counts.groupBy("sheet").agg(
        F.sum(F.when(~F.col("panel").isin(blank_label, total_label), F.col("n"))).cast("bigint").alias("panel_sum"),
        F.max(F.when(F.col("panel") == total_label, F.col("n"))).cast("bigint").alias("typed_total"))
    return per_sheet.withColumn("total_ok", F.col("panel_sum").eqNullSafe(F.col("typed_total")))


def incomplete_records(submissions: DataFrame) -> DataFrame:
    """Records that would fall out of the published body: no contributor, no topic, or no
    chapter. One pass over the table; the author test reads the raw list without parsing it."""
    from galley.operators.contributors import has_contributors

    flags = recode_category(submissions).select(
        "record_id", "modality", (~has_contributors(F.col("authors"))).alias("no_authors"),
        F.col("topic").isNull().alias("no_topic"), F.col("chapter").isNull().alias("unmapped_chapter"))
    return flags.where(F.col("no_authors") | F.col("no_topic") | F.col("unmapped_chapter"))


# A well-formed contact address: local part, ``@``, two or more dot-separated domain labels.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+\z"


def invalid_emails(df: DataFrame, column: str = "email") -> DataFrame:
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(EMAIL_PATTERN)).select(
        "record_id", column)


def column_null_profile(df: DataFrame, columns=SUBMISSION_COLUMNS) -> DataFrame:
    """Per column: row count, NULLs, and values that are empty or only white space."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        if types[c] == "string":
            blank = F.col(c).rlike(r"^[ \t\n\x0B\f\r\u00A0]*\z")
            aggs.append(F.count(F.when(blank, 1)).alias(f"{c}__blank"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__blank"))
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col("__rows").alias("n_rows"),
        F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__blank").alias("n_blank")) for c in columns])))


def oral_with_schedule(submissions: DataFrame) -> DataFrame:
    return recode_category(submissions).where(
        (F.col("chapter") == F.lit("Oral")) & F.col("presented_on").isNotNull() & F.col("room").isNotNull())


def room_schedule_conflicts(submissions: DataFrame) -> DataFrame:
    """Oral presentations booked in the same room, day and time slot."""
    talks = oral_with_schedule(submissions).where(F.col("time_slot").isNotNull())
    return (talks.groupBy("presented_on", "room", "time_slot")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("record_id")).alias("record_ids"))
            .where(F.col("n") >= 2))


def slot_minutes(c):
    """Minutes after midnight of a leading ``H``, ``HH``, ``H:MM``, ``HH:MM`` or ``HHhMM``."""
    m = F.regexp_extract(c, r"^([0-9]{1,2})(?:[:h]([0-9]{2}))?", 0)
    hours = F.regexp_extract(c, r"^([0-9]{1,2})", 1)
    minutes = F.regexp_extract(c, r"^[0-9]{1,2}[:h]([0-9]{2})", 1)
    value = hours.cast("int") * 60 + F.when(minutes == "", 0).otherwise(minutes.cast("int"))
    return F.when(c.isNull() | (m == ""), F.lit(None).cast("int")).otherwise(value)


def session_program(prepared: DataFrame) -> DataFrame:
    """The oral programme: per day and room, talks ordered by start time, then public id.

    A room-day holds a bounded number of talks, so the window per ``(day, room)`` stays small.
    """
    talks = oral_with_schedule(prepared.drop("chapter")).withColumn("slot_minutes", slot_minutes(F.col("time_slot")))
    w = Window.partitionBy("presented_on", "room").orderBy(
        F.col("slot_minutes").asc_nulls_last(), F.col("pub_id").asc(), F.col("record_id").asc())
    return talks.select("presented_on", "room", F.row_number().over(w).cast("int").alias("seq"),
                        "record_id", "pub_id", "slot_minutes")


def title_key(c):
    """Title comparison key: NFC, lower case, white space runs as one space, trimmed, trailing
    full stops removed."""
    k = F.lower(text.nfc(c))
    k = F.regexp_replace(k, r"[ \t\n\x0B\f\r\u00A0]+", " ")
    k = F.btrim(k, F.lit(" "))
    return F.regexp_replace(k, r"\.+\z", "")


def duplicate_titles(submissions: DataFrame) -> DataFrame:
    keyed = submissions.select(title_key(F.col("title")).alias("title_key"), "record_id")
    return (keyed.where(F.col("title_key").isNotNull() & (F.col("title_key") != ""))
            .groupBy("title_key").agg(F.count(F.lit(1)).alias("n"),
                                      F.array_sort(F.collect_list("record_id")).alias("record_ids"))
            .where(F.col("n") >= 2))


def country_distribution(submissions: DataFrame) -> DataFrame:
    key = text.unaccent(F.upper(F.regexp_replace(F.col("country"), r"^[ \t\n\x0B\f\r\u00A0]+|[ \t\n\x0B\f\r\u00A0]+\z", "")))
    keyed = submissions.select(F.when(key == "", F.lit(None)).otherwise(key).alias("country_key"))
    return keyed.groupBy("country_key").agg(F.count(F.lit(1)).alias("n"))


def affiliation_frequency(contributors: DataFrame) -> DataFrame:
    """Works and contributors per institution, merging case, accent and spacing variants."""
    key = text.collapse_space(text.fold(F.col("affiliation")))
    return (contributors.where(F.col("affiliation").isNotNull())
            .select(key.alias("affiliation_key"), "record_id")
            .groupBy("affiliation_key")
            .agg(F.count_distinct("record_id").alias("n_records"), F.count(F.lit(1)).alias("n_contributors")))


def missing_corresponding_author(submissions_with_contributors: DataFrame) -> DataFrame:
    """Records naming a responsible author that none of their contributors matches."""
    df = submissions_with_contributors
    missing = (F.col("responsible").isNotNull() & F.col("contributors").isNotNull()
               & ~F.exists("contributors", lambda x: x["is_corresponding"]))
    # The rows come out of a generator, so the test is evaluated once, where the contributors
    # are built; a plain filter would be pushed below that projection and parse every list twice.
    hit = F.when(missing, F.array(F.struct(
        F.col("responsible").alias("responsible"),
        F.size("contributors").cast("bigint").alias("n_contributors"))))
    return (df.select("record_id", F.inline_outer(hit))
            .where(F.col("n_contributors").isNotNull())
            .select("record_id", "responsible", "n_contributors"))


def source_audit_report(submissions: DataFrame, lists: dict[str, DataFrame], key: str = "record_id") -> DataFrame:
    """How well submissions and presentation lists agree, as ``(metric, value)`` rows.

    Every table is read once: the lists are reduced to one row per record, which meets its submission in one join.
    """
    of = {name: F.col("list_name") == F.lit(name) for name in lists}
    listed = list_versions(lists, key).groupBy(key).agg(
        *[F.sum(F.when(own, F.col("n"))).alias(f"{name}_rows") for name, own in of.items()],
        *[F.count_if(own).alias(f"{name}_versions") for name, own in of.items()])
    subs = recode_category(submissions).select(key, "chapter", "topic", "authors", F.lit(True).alias("submitted"))
    both = subs.join(listed, key, "full_outer")
    submitted, coded = F.col("submitted").isNotNull(), F.col(key).isNotNull()
    in_list = {name: F.col(f"{name}_rows").isNotNull() & coded for name in lists}
    counts = {"submissions": submitted, "unlisted": submitted & ~reduce(Column.__or__, in_list.values())}
    for name, there in in_list.items():
        short = name.removesuffix("_list")
        counts |= {f"{short}_keys": there, f"in_{short}": submitted & there, f"{short}_orphans": there & ~submitted,
                   f"{short}_conflicts": there & (F.col(f"{name}_versions") > 1)}
    counts |= {"unmapped_chapter": submitted & F.col("chapter").isNull(), "no_topic": submitted & F.col("topic").isNull(),
               "no_authors": submitted & F.col("authors").isNull()}
    figures = both.agg(*[F.count_if(condition).alias(metric) for metric, condition in counts.items()],
                       *[F.coalesce(F.sum(f"{name}_rows"), F.lit(0)).alias(f"{name.removesuffix('_list')}_rows") for name in lists])
    return figures.select(F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("value")) for metric in figures.columns])))


# Reference SQL (DuckDB dialect, input tables registered as views under their own names).

CONFLICTING_DUPLICATES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS list_name, record_id, count(*) AS n_rows,
       count(DISTINCT {{'t': title, 'a': abstract, 'o': topic, 'm': modality, 'r': responsible,
                        'u': authors}}) AS n_versions,
       count(DISTINCT {{'z': title IS NULL, 't': title}}) > 1 AS title_differs
FROM {name}
WHERE record_id IS NOT NULL
GROUP BY record_id
HAVING count(DISTINCT {{'t': title, 'a': abstract, 'o': topic, 'm': modality, 'r': responsible,
                        'u': authors}}) > 1""" for name in ("oral_list", "poster_list"))

LIST_SUBMISSION_MISMATCH_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS list_name, l.record_id, '{c}' AS column_name, count(*) AS n_rows
FROM {name} l JOIN submissions s ON l.record_id = s.record_id
WHERE l.{c} IS DISTINCT FROM s.{c}
GROUP BY l.record_id""" for name in ("oral_list", "poster_list") for c in LIST_CONTENT)

ORPHAN_LIST_RECORDS_SQL = """
SELECT 'not_submitted' AS kind, 'oral_list' AS list_name, record_id, count(*) AS n_rows
FROM oral_list
WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM submissions)
GROUP BY record_id
UNION ALL
SELECT 'not_submitted', 'poster_list', record_id, count(*)
FROM poster_list
WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM submissions)
GROUP BY record_id
UNION ALL
SELECT 'unlisted', NULL, record_id, CAST(0 AS BIGINT)
FROM submissions
WHERE record_id NOT IN (SELECT record_id FROM oral_list WHERE record_id IS NOT NULL
                        UNION SELECT record_id FROM poster_list WHERE record_id IS NOT NULL)
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       """ + (f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r\\xA0]*'))"
              if c not in ("record_id", "presented_on") else "CAST(0 AS BIGINT)")
    + " AS n_blank FROM submissions" for c in SUBMISSION_COLUMNS)

INVALID_EMAILS_SQL = r"""
SELECT record_id, email
FROM submissions
WHERE email IS NOT NULL
  AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
"""

COUNTRY_DISTRIBUTION_SQL = r"""
SELECT NULLIF(strip_accents(upper(regexp_replace(country,
         '^[ \t\n\x0B\f\r\x{A0}]+|[ \t\n\x0B\f\r\x{A0}]+$', '', 'g'))), '') AS country_key,
       count(*) AS n
FROM submissions
GROUP BY ALL
"""

ROOM_SCHEDULE_CONFLICTS_SQL = """
SELECT presented_on, room, time_slot, count(*) AS n, list_sort(list(record_id)) AS record_ids
FROM submissions
WHERE modality = 'Aprovado para Apresentação Oral'
  AND presented_on IS NOT NULL AND room IS NOT NULL AND time_slot IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
"""

CONTROL_CHAR_AUDIT_SQL = r"""
WITH marked AS (
  SELECT record_id, abstract,
         CAST(length(abstract)
              - length(regexp_replace(abstract, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x{9F}]', '', 'g'))
              AS INTEGER) AS n_bad
  FROM submissions
)
SELECT record_id, n_bad,
       regexp_replace(abstract, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x{9F}]', ' ', 'g') AS cleaned
FROM marked
WHERE n_bad > 0
"""

HEADING_FREQUENCY_SQL = r"""
WITH firsts AS (
  SELECT regexp_extract(abstract, '[^ \t\n\x0B\f\r:,;.]+:|[A-Z]{2,}') AS token
  FROM submissions
  WHERE abstract IS NOT NULL
), counts AS (
  SELECT token, count(*) AS n FROM firsts WHERE token <> '' GROUP BY token
)
SELECT token, n, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank
FROM counts
"""

PANEL_COUNT_RECONCILIATION_SQL = """
WITH sheet AS (
  SELECT panel, CAST(sum(n) AS BIGINT) AS sheet_n
  FROM panel_counts
  WHERE panel NOT IN ('(em branco)', 'Total')
  GROUP BY panel
), present AS (
  SELECT panel, count(*) AS actual_n
  FROM submissions
  WHERE panel IS NOT NULL AND panel <> ''
  GROUP BY panel
)
SELECT coalesce(s.panel, d.panel) AS panel, s.sheet_n, d.actual_n,
       CASE WHEN s.panel IS NULL THEN 'not_in_sheet'
            WHEN d.panel IS NULL THEN 'not_in_data'
            WHEN s.sheet_n = d.actual_n THEN 'match'
            ELSE 'count_differs' END AS status
FROM sheet s FULL OUTER JOIN present d ON s.panel = d.panel
"""

LIST_MODALITY_MISMATCH_SQL = """
WITH oral AS (SELECT DISTINCT record_id FROM oral_list WHERE record_id IS NOT NULL),
poster AS (SELECT DISTINCT record_id FROM poster_list WHERE record_id IS NOT NULL),
subs AS (
  SELECT record_id, modality,
         CASE modality WHEN 'Aprovado para Apresentação Oral' THEN 'Oral'
                       WHEN 'Aprovado para Pôster Impresso' THEN 'Pôster' END AS chapter
  FROM submissions
)
SELECT 'oral_list' AS list_name, s.record_id, s.chapter, s.modality,
       s.record_id IN (SELECT record_id FROM poster) AS in_both
FROM oral o JOIN subs s ON o.record_id = s.record_id
WHERE s.chapter IS NULL OR s.chapter <> 'Oral'
UNION ALL
SELECT 'poster_list', s.record_id, s.chapter, s.modality,
       s.record_id IN (SELECT record_id FROM oral)
FROM poster p JOIN subs s ON p.record_id = s.record_id
WHERE s.chapter IS NULL OR s.chapter <> 'Pôster'
"""

SOURCE_AUDIT_REPORT_SQL = """
WITH listed AS (
  SELECT record_id FROM oral_list WHERE record_id IS NOT NULL
  UNION SELECT record_id FROM poster_list WHERE record_id IS NOT NULL
), conflicts AS (
  SELECT 'oral' AS l, record_id FROM oral_list WHERE record_id IS NOT NULL GROUP BY record_id
  HAVING count(DISTINCT {'t': title, 'a': abstract, 'o': topic, 'm': modality, 'r': responsible,
                         'u': authors}) > 1
  UNION ALL
  SELECT 'poster', record_id FROM poster_list WHERE record_id IS NOT NULL GROUP BY record_id
  HAVING count(DISTINCT {'t': title, 'a': abstract, 'o': topic, 'm': modality, 'r': responsible,
                         'u': authors}) > 1
)
SELECT 'oral_rows' AS metric, count(*) AS value FROM oral_list
UNION ALL SELECT 'oral_keys', count(DISTINCT record_id) FROM oral_list
UNION ALL SELECT 'poster_rows', count(*) FROM poster_list
UNION ALL SELECT 'poster_keys', count(DISTINCT record_id) FROM poster_list
UNION ALL SELECT 'submissions', count(*) FROM submissions
UNION ALL SELECT 'in_oral', count(DISTINCT record_id) FROM submissions
  WHERE record_id IN (SELECT record_id FROM oral_list WHERE record_id IS NOT NULL)
UNION ALL SELECT 'in_poster', count(DISTINCT record_id) FROM submissions
  WHERE record_id IN (SELECT record_id FROM poster_list WHERE record_id IS NOT NULL)
UNION ALL SELECT 'oral_conflicts', count(*) FROM conflicts WHERE l = 'oral'
UNION ALL SELECT 'poster_conflicts', count(*) FROM conflicts WHERE l = 'poster'
UNION ALL SELECT 'oral_orphans', count(DISTINCT record_id) FROM oral_list
  WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM submissions)
UNION ALL SELECT 'poster_orphans', count(DISTINCT record_id) FROM poster_list
  WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM submissions)
UNION ALL SELECT 'unlisted', count(*) FROM submissions
  WHERE record_id NOT IN (SELECT record_id FROM listed)
UNION ALL SELECT 'unmapped_chapter', count(*) FROM submissions
  WHERE modality IS NULL
     OR modality NOT IN ('Aprovado para Apresentação Oral', 'Aprovado para Pôster Impresso')
UNION ALL SELECT 'no_topic', count(*) FROM submissions WHERE topic IS NULL
UNION ALL SELECT 'no_authors', count(*) FROM submissions WHERE authors IS NULL
"""

DUPLICATE_TITLES_SQL = r"""
WITH keyed AS (
  SELECT record_id,
         regexp_replace(trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\n\x0B\f\r\x{A0}]+', ' ', 'g'), ' '),
                        '\.+$', '') AS title_key
  FROM submissions
  WHERE title IS NOT NULL
)
SELECT title_key, count(*) AS n, list_sort(list(record_id)) AS record_ids
FROM keyed
WHERE title_key <> ''
GROUP BY title_key
HAVING count(*) >= 2
"""

SHEET_TOTAL_CHECK_SQL = """
WITH per_sheet AS (
  SELECT sheet,
         CAST(sum(n) FILTER (WHERE panel NOT IN ('(em branco)', 'Total')) AS BIGINT) AS panel_sum,
         CAST(max(n) FILTER (WHERE panel = 'Total') AS BIGINT) AS typed_total
  FROM panel_counts
  GROUP BY sheet
)
SELECT sheet, panel_sum, typed_total, panel_sum IS NOT DISTINCT FROM typed_total AS total_ok
FROM per_sheet
"""
