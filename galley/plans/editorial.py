"""Tables for the editors: problems, poster map, text repairs, institution names, corrected editions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galley.functions import encoding, ids, text
from galley.operators import contributors as contrib
from galley.operators import phrases
from galley.operators import prepare as prep
from galley.operators.ordering import global_row_number
from galley.plans import documents, run
from galley.sources.storage import read_current, store_table, write_document

# Problem kinds that fail a strict run. Suspect names need an editor's eye but spoil nothing.
BLOCKING_REPORTS = ("quarantine", "repeated_key", "malformed_markup")


def problem_reports(submissions: DataFrame, quarantine: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write every problem that would stop the load or spoil the proceedings as one table
    ``(report, place, item, detail)``; in strict mode then fail on any but suspect names."""
    markup = prep.validate_markup(prep.with_markup(submissions))
    narrow = prep.assign_public_ids(submissions.select("record_id", "panel"))
    findings = {
        "quarantine": (quarantine, "file_name", "row_no", F.col("reason")),
        "repeated_key": (prep.prepared_key_check(narrow), "key_name", "key_value", F.col("n")),
        "malformed_markup": (markup.where("NOT well_formed").withColumn("place", F.lit("abstract")),
                             "place", "record_id", F.lit(None)),
        "suspect_name": (contrib.suspect_names(contrib.build_contributors(submissions)),
                         "record_id", "contrib_id", F.col("full_name")),
    }
    rows = [df.select(F.lit(report).alias("report"), F.col(place).cast("string").alias("place"),
                      F.col(item).cast("string").alias("item"), detail.cast("string").alias("detail"))
            for report, (df, place, item, detail) in findings.items()]
    stored = store_table(reduce(DataFrame.unionByName, rows), f"{out_dir}/problems")
    if strict and stored.where(F.col("report").isin(*BLOCKING_REPORTS)).limit(1).count():
        raise prep.CheckFailed(f"see problems under {out_dir}")
    return stored


def poster_area_schedule(submissions: DataFrame) -> DataFrame:
    """Per day and poster area, the panels in panel-number order with their records.

    Positions are counted over the whole table and then moved to start at 1 in each area, so an area
    that holds most posters is still spread over many tasks.
    """
    record = F.struct("record_id", "title")
    panels = (prep.filter_chapter(submissions, "Pôster")
              .groupBy("presented_on", F.col("room").alias("area"), F.nullif("panel", F.lit("")).alias("panel"))
              .agg(F.array_sort(F.collect_list(record)).alias("records")))
    number = F.regexp_extract("panel", "^0*([0-9]*)", 1)
    numbered = global_row_number(panels, [F.col("presented_on"), F.col("area"), F.col("panel").isNull(),
                                          F.length(number), number, F.col("panel")])
    starts = numbered.groupBy(F.col("presented_on").alias("day"), F.col("area").alias("room")).agg(
        F.min("pos").alias("start"))
    same_area = F.col("presented_on").eqNullSafe(F.col("day")) & F.col("area").eqNullSafe(F.col("room"))
    return numbered.join(starts, same_area).select(
        "presented_on", "area", (F.col("pos") - F.col("start") + 1).cast("int").alias("seq"), "panel",
        F.col("records.record_id").alias("record_ids"), F.col("records.title").alias("titles"))


def repair_text_encoding(submissions: DataFrame) -> DataFrame:
    """Every text value that was decoded with the wrong character set, repaired."""
    columns = [name for name, kind in submissions.dtypes if kind == "string"]
    values = submissions.unpivot("record_id", columns, "column_name", "value")
    return values.where(F.col("value").rlike(encoding.NEEDS_REPAIR)).select(
        "record_id", "column_name", F.size(encoding.repairs(F.col("value"))).alias("n_repairs"),
        encoding.repair(F.col("value")).alias("repaired"))


def institution_key(affiliation: Column) -> Column:
    """What spellings of one institution share: its words without case, accents and punctuation."""
    words = F.btrim(F.regexp_replace(text.fold(text.nfc(affiliation)), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(words == "", affiliation).otherwise(words)


def affiliation_canonical_names(contributors: DataFrame) -> DataFrame:
    """Each spelling of an institution with the most frequent one, ties going to the first by code
    points. Only distinct spellings are grouped, however often an institution occurs."""
    spellings = (contributors.where("affiliation <> ''").groupBy("affiliation").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("cluster_key", institution_key(F.col("affiliation"))))
    by_use = Window.partitionBy("cluster_key").orderBy(F.desc("n"), "affiliation")
    return spellings.select("affiliation", "cluster_key", F.first("affiliation").over(by_use).alias("canonical_name"),
                            "n")


def corrected_edition(submissions: DataFrame, corrected: DataFrame, out_dir: str) -> DataFrame:
    """Publish the corrected submissions and list each record that differs from the first edition.

    Writes the corrected submissions, their prepared tables and the four documents under
    ``out_dir``, and the list as ``changes``. Public identifiers are assigned anew, so a withdrawn talk
    renumbers the later ones. A record whose fields and identifier are all the same prints the same, so blocks
    are only built and compared for the others, whose codes are stored as ``edited_records``.
    """
    corrected = store_table(corrected, f"{out_dir}/submissions")
    run.proceedings_run(corrected, out_dir)
    first, second = prep.identify_records(submissions), prep.identify_records(corrected)
    shown = ("chapter", "topic", "pub_id", "block")

    def fingerprints(records: DataFrame, side: str) -> DataFrame:
        fields = F.to_json(F.struct(*documents.BLOCK_SOURCES), {"ignoreNullFields": "false"})
        return records.select("record_id", F.sha2(fields, 256).alias(side))

    edited = store_table(
        fingerprints(first, "old").join(fingerprints(second, "new"), "record_id", "full_outer")
        .where(~F.col("old").eqNullSafe(F.col("new"))).select(F.col("record_id").alias("edited")).distinct(),
        f"{out_dir}/edited_records")

    def edition(records: DataFrame, side: str) -> DataFrame:
        records = records.join(edited, F.col("record_id").eqNullSafe(F.col("edited")), "left_semi")
        return documents.record_blocks(records).select("record_id", F.struct(*shown).alias(side))

    published = read_current(corrected.sparkSession, f"{out_dir}/prepared")
    both = edition(first, "old").join(edition(published, "new"), "record_id", "full_outer")
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changes = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "record_id", status.alias("status"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in shown for side in ("old", "new")])
    return store_table(changes, f"{out_dir}/changes")


def subject_index(submissions: DataFrame, out_dir: str) -> DataFrame:
    """Store the subject index as ``subjects`` and write it as the document ``subject-index`` under ``out_dir``.

    One row per phrase and record that uses it; in the document, one line per phrase in Portuguese order with
    links to the works.
    """
    numbered = prep.assign_public_ids(submissions.select("record_id", "panel")).select("record_id", "pub_id")
    entries = store_table(phrases.subject_index(submissions).join(numbered, "record_id").select(
        "phrase", "record_id", "pub_id", "n", "score"), f"{out_dir}/subjects")
    work = F.struct(*[key.alias(f"key_{i}") for i, key in enumerate(ids.pub_id_keys(F.col("pub_id")))], F.concat(
        F.lit('<a href="#'), text.escape_attribute(ids.anchor_key(F.col("pub_id"))), F.lit('">'), text.escape_text(F.col("pub_id")), F.lit("</a>")).alias("link"))
    lines = entries.groupBy("phrase").agg(F.array_sort(F.collect_set(work)).alias("works")).select(
        "phrase", F.concat(F.lit("<p>"), F.col("phrase"), F.lit("..."), F.array_join("works.link", ", "), F.lit("</p>")).alias("fragment"))
    write_document(global_row_number(lines, ids.pt_order(F.col("phrase"))), f"{out_dir}/subject-index", in_order=True)
    return entries
