"""Contributors: unpacking author lists, numbering, names and bylines.

An author list belongs to one record and is short, so every step here (splitting,
de-duplication, numbering, affiliation ranks, corresponding-author flags, bylines) is computed
inside the record's own row with Spark's array functions. The contributor table is then an
``inline`` of that array: building it needs no shuffle at all, and it stays co-located with the
records it came from.

The array ``contributors`` holds structs ``(first_pos, full_name, short_name, affiliation,
contrib_id, aff_id, is_corresponding)`` ordered by ``contrib_id``; it is NULL for a record with
no contributors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.functions import names, text

CONTRIBUTOR_FIELDS = ("first_pos", "full_name", "short_name", "affiliation", "contrib_id",
                      "aff_id", "is_corresponding")

# Folded words that mark an institution written in a person's name slot.
INSTITUTION_WORDS = (
    "HOSPITAL", "UNIVERSIDADE", "UNIVERSITY", "FACULDADE", "INSTITUTO", "INSTITUTE",
    "DEPARTAMENTO", "DEPARTMENT", "PROGRAMA", "CENTRO", "CLINICA", "SERVICO", "SETOR",
)

# A name slot longer than this is taken for an institution.
SUSPECT_NAME_LENGTH = 50


# An author list yields at least one contributor exactly when some entry (at the start or after a
# ';'), past its leading spaces and slashes, has a first part holding a character other than
# space, comma and full stop: that character survives the cleaning of the full name.
HAS_CONTRIBUTOR_PATTERN = r"(^|;) *(/+)?[ ,.]*[^ ,.;/]"


def has_contributors(authors: Column) -> Column:
    """True when the packed author list yields at least one contributor.

    A cheap test on the raw text, equal to "the contributor array is not NULL", for filters:
    Spark pushes a filter on a computed column below the projection that computes it, so a
    filter on the parsed array would parse every list twice.
    """
    return F.coalesce(authors.rlike(HAS_CONTRIBUTOR_PATTERN), F.lit(False))


def clean_part(c: Column) -> Column:
    """Drop leading and trailing spaces and ``,.;/`` from one part of an author entry."""
    return F.btrim(c, F.lit(" ,.;/"))


def with_contributors(records: DataFrame, authors: str = "authors",
                      responsible: str = "responsible", target: str = "contributors") -> DataFrame:
    """Add the record's contributor array, parsed from ``full/short/affiliation;…``.

    Outer ``;`` are stripped and the list is split on ``;``; each entry loses outer spaces, then
    outer ``/``, and is split on ``/`` into full name, short name and affiliation (missing parts
    NULL, later parts ignored); each part loses outer spaces and ``,.;/``. Entries without a full
    name are dropped and exact repeats merge into their first occurrence. Contributors are
    numbered in order of first appearance; affiliations are ranked alphabetically by their
    folded text (equal ones share a number, NULL last); a contributor is corresponding when its
    folded name equals the folded responsible author.
    """
    # No lambda below refers to a column other than its own arguments. Catalyst may inline a
    # column defined in an earlier projection into a lambda body, which would re-parse the whole
    # list once per element; context such as the affiliation list is passed in through the
    # accumulator of ``aggregate`` instead.
    body = F.regexp_replace(F.col(authors), "^;+|;+\\z", "")
    entries = F.split(body, ";")
    parts = F.transform(entries, lambda e: F.split(
        F.btrim(text.strip_spaces(e), F.lit("/")), "/"))
    parsed = F.transform(parts, lambda p, i: F.struct(
        (i + 1).cast("int").alias("first_pos"),
        clean_part(F.try_element_at(p, F.lit(1))).alias("full_name"),
        clean_part(F.try_element_at(p, F.lit(2))).alias("short_name"),
        clean_part(F.try_element_at(p, F.lit(3))).alias("affiliation")))
    kept = F.filter(parsed, lambda x: x["full_name"].isNotNull() & (x["full_name"] != F.lit("")))
    # Exact repeats merge into their first occurrence, so entries stay in first-position order.
    empty = F.array().cast(kept_type())
    unique = F.aggregate(kept, empty, lambda acc, x: F.when(
        F.exists(acc, lambda y: y["full_name"].eqNullSafe(x["full_name"])
                 & y["short_name"].eqNullSafe(x["short_name"])
                 & y["affiliation"].eqNullSafe(x["affiliation"])), acc)
        .otherwise(F.concat(acc, F.array(x))))
    df = records.withColumn("__unique", unique)
    affs = F.sort_array(F.array_distinct(F.filter(
        F.transform("__unique", lambda x: text.fold(x["affiliation"])), lambda a: a.isNotNull())))
    start = F.struct(affs.alias("affs"), text.fold(F.col(responsible)).alias("key"),
                     F.array().cast(contributor_type()).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        folded_aff = text.fold(x["affiliation"])
        row = F.struct(
            x["first_pos"].alias("first_pos"),
            x["full_name"].alias("full_name"),
            x["short_name"].alias("short_name"),
            x["affiliation"].alias("affiliation"),
            (F.size(acc["out"]) + 1).cast("bigint").alias("contrib_id"),
            F.when(x["affiliation"].isNull(), F.size(acc["affs"]) + 1)
             .otherwise(F.array_position(acc["affs"], folded_aff)).cast("bigint").alias("aff_id"),
            F.coalesce(acc["key"] == text.fold(x["full_name"]), F.lit(False)).alias("is_corresponding"))
        return F.struct(acc["affs"].alias("affs"), acc["key"].alias("key"),
                        F.concat(acc["out"], F.array(row)).alias("out"))

    contributors = F.aggregate("__unique", start, step, lambda acc: acc["out"])
    df = df.withColumn(target, F.when(F.size("__unique") > 0, contributors))
    return df.drop("__unique")


def kept_type() -> str:
    """Type of one parsed author entry, as a DDL string for an array."""
    return ("array<struct<first_pos:int,full_name:string,short_name:string,"
            "affiliation:string>>")


def contributor_type() -> str:
    """Type of the contributor array, as a DDL string."""
    return ("array<struct<first_pos:int,full_name:string,short_name:string,affiliation:string,"
            "contrib_id:bigint,aff_id:bigint,is_corresponding:boolean>>")


def contributor_rows(records: DataFrame, source: str = "contributors",
                     keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """One row per contributor (``inline`` of the array), carrying the ``keep`` columns.

    The outer form plus a filter on an output column is used because, for plain ``inline``,
    Spark infers a ``size(array) > 0`` filter and pushes it below earlier exchanges, which would
    evaluate the whole author-list parse a second time.
    """
    return (records.select(*keep, F.inline_outer(F.col(source)))
            .where(F.col("contrib_id").isNotNull()))


def build_contributors(submissions: DataFrame) -> DataFrame:
    """The contributors table: one row per distinct author entry of each record."""
    return contributor_rows(with_contributors(submissions)).select(
        "record_id", "contrib_id", "full_name", "short_name", "affiliation", "aff_id",
        "is_corresponding", "first_pos")


def suspect_names(contributors: DataFrame) -> DataFrame:
    """Contributors whose name slot holds an institution: a long name, or a folded name that
    contains an institution word."""
    folded = text.fold(F.col("full_name"))
    hit = F.length("full_name") > SUSPECT_NAME_LENGTH
    for word in INSTITUTION_WORDS:
        hit = hit | folded.contains(word)
    return contributors.where(hit).select("record_id", "contrib_id", "aff_id", "full_name")


def distinct_full_names(contributors: DataFrame) -> DataFrame:
    return contributors.select("full_name").where(F.col("full_name").isNotNull()).distinct()


def standardize_names(contributors: DataFrame) -> DataFrame:
    """``(full_name, display_name)`` for each distinct contributor name."""
    return distinct_full_names(contributors).withColumn(
        "display_name", names.standardize_name(F.col("full_name")))


def index_names(contributors: DataFrame) -> DataFrame:
    """``(full_name, index_name)`` for each distinct contributor name."""
    return distinct_full_names(contributors).withColumn(
        "index_name", names.index_name(F.col("full_name")))


def citation_names(contributors: DataFrame) -> DataFrame:
    """Citation form of each contributor: surname plus initials."""
    surname, initials = names.citation_parts(F.col("full_name"), F.col("short_name"))
    return contributors.select(
        "record_id", "first_pos", initials.alias("initials"),
        names.citation_name(F.col("full_name"), F.col("short_name")).alias("citation_name"))


def with_bylines(records: DataFrame, source: str = "contributors") -> DataFrame:
    """Add ``names`` and ``affiliations``, the record's byline, from its contributor array.

    ``names``: per contributor in number order, the escaped citation name followed by its
    affiliation number in ``<sup>`` when it has an affiliation. ``affiliations``: one entry per
    affiliation number in numeric order, the number in ``<sup>`` followed by the standardised,
    escaped spelling of the first contributor holding it. Both are NULL without contributors.
    """
    c = F.col(source)
    name_list = F.transform(c, lambda x: F.concat(
        text.escape_text(names.citation_name(x["full_name"], x["short_name"])),
        F.when(x["affiliation"].isNotNull(),
               F.concat(F.lit("<sup>"), x["aff_id"].cast("string"), F.lit("</sup>")))
         .otherwise(F.lit(""))))
    # The first contributor holding each affiliation number gives its spelling. The fold keeps
    # lambdas free of references to other columns (see ``with_contributors``).
    firsts = F.aggregate(
        c, F.array().cast("array<struct<n:bigint,a:string>>"),
        lambda acc, x: F.when(x["affiliation"].isNull()
                              | F.exists(acc, lambda y: y["n"] == x["aff_id"]), acc)
        .otherwise(F.concat(acc, F.array(F.struct(x["aff_id"].alias("n"),
                                                  x["affiliation"].alias("a"))))))
    ordered = F.sort_array(firsts)
    aff_list = F.transform(ordered, lambda x: F.concat(
        F.lit("<sup>"), x["n"].cast("string"), F.lit("</sup>"),
        text.escape_text(names.standardize_name(x["a"]))))
    return records.withColumn("names", name_list).withColumn("affiliations", aff_list)


def bylines(submissions: DataFrame) -> DataFrame:
    """``(record_id, names, affiliations)`` for each record that has contributors."""
    kept = submissions.where(has_contributors(F.col("authors")))
    return with_bylines(with_contributors(kept)).select("record_id", "names", "affiliations")


def nest_children(submissions: DataFrame) -> DataFrame:
    """Each record with the full names of its contributors in number order (NULL if none)."""
    return with_contributors(submissions).select(
        "record_id", F.transform("contributors", lambda x: x["full_name"]).alias("names"))


def unnest_contributors(nested: DataFrame, source: str = "contributors") -> DataFrame:
    """Typed rows from a nested contributor array, reading only the named fields."""
    return nested.select("record_id", F.explode_outer(F.col(source)).alias("__c")).where(
        F.col("__c").isNotNull()).select(
        "record_id", F.col("__c.contrib_id").alias("contrib_id"),
        F.col("__c.full_name").alias("full_name"), F.col("__c.aff_id").alias("aff_id"))


METADATA_EXCLUDED = ("abstract", "authors")


def with_metadata(records: DataFrame, columns=None, target: str = "metadata") -> DataFrame:
    """Add one JSON document per record: the given columns (by default all but the abstract and
    the packed authors), the chapter and the contributor array. NULL fields are written as
    ``null``; dates as ``yyyy-MM-dd``."""
    from galley.functions.ids import recode_chapter

    if columns is None:
        columns = [c for c in records.columns
                   if c not in METADATA_EXCLUDED and c not in ("contributors", "chapter")]
    contribs = F.transform("contributors", lambda x: F.struct(
        x["full_name"].alias("full_name"), x["short_name"].alias("short_name"),
        x["affiliation"].alias("affiliation"), x["aff_id"].alias("aff_id"),
        x["is_corresponding"].alias("is_corresponding"), x["contrib_id"].alias("contrib_id")))
    doc = F.struct(*[F.col(c) for c in columns],
                   recode_chapter(F.col("modality")).alias("chapter"),
                   contribs.alias("contributors"))
    return records.withColumn(target, F.to_json(doc, {"ignoreNullFields": "false"}))


def record_metadata(submissions: DataFrame) -> DataFrame:
    return with_metadata(with_contributors(submissions)).select("record_id", "metadata")
