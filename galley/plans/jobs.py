"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
``tables_dir/<name>.parquet`` and returns the result as a DataFrame. Jobs that store tables or
documents also take ``out_dir``, whose earlier tables and documents they replace; by default they
write to a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.functions import ids
from galley.operators import aggregates as agg
from galley.operators import analytics, audits
from galley.operators import contributors as contrib
from galley.operators import prepare as prep
from galley.operators import exports, people, phrases, sections, similarity
from galley.plans import documents, editorial, poster_plan, printed, run
from galley.session import work_dir
from galley.sources import csv_exports
from galley.sources.storage import read_document, store_table
from galley.sources.tables import PRESENTATION_LISTS, SUBMISSION_COLUMNS, read_table


def _subs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "submissions")


def _lists(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in PRESENTATION_LISTS}


def _prepared(spark: SparkSession, base: str) -> DataFrame:
    return prep.identify_records(_subs(spark, base))


def _contributors(spark: SparkSession, base: str) -> DataFrame:
    return contrib.build_contributors(_subs(spark, base))


# Preparation ------------------------------------------------------------------------------

def recode_category(spark, base):
    return prep.recode_category(_subs(spark, base)).select("record_id", "modality", "chapter")


def filter_chapter(spark, base, chapter: str = "Pôster"):
    return prep.filter_chapter(_subs(spark, base), chapter).select("record_id", "topic", "panel")


def lookup_records(spark, base):
    return prep.lookup_records(_subs(spark, base), read_table(spark, base, "oral_list"))


def escape_markup(spark, base):
    return prep.escape_markup(_subs(spark, base)).select("record_id", "abstract_xml")


def highlight_headings(spark, base):
    return prep.highlight_headings(prep.escape_markup(_subs(spark, base))).select("record_id", "abstract_xml")


def validate_markup(spark, base):
    df = prep.highlight_headings(prep.escape_markup(_subs(spark, base)))
    return prep.validate_markup(df).select("record_id", "well_formed")


def assign_public_ids(spark, base):
    return prep.assign_public_ids(_subs(spark, base)).select("record_id", "panel", "pub_id")


def unique_key_check(spark, base):
    subs = _subs(spark, base)
    ids_ = prep.assign_public_ids(subs.select("record_id", "panel"))
    rec = prep.unique_key_check(subs, {"record_id": F.col("record_id")})
    pub = prep.unique_key_check(ids_, {"pub_id": F.col("pub_id")})
    return rec.unionByName(pub)


def update_from(spark, base):
    updates = prep.first_value_per_key(read_table(spark, base, "poster_list"), "record_id", "topic")
    return prep.update_from(_subs(spark, base), updates, "record_id", "topic").select("record_id", "topic")


def prepare_submissions(spark, base, out_dir: str | None = None):
    return run.store_prepared(_subs(spark, base), out_dir or work_dir(spark, "prepare"))


# Aggregates -------------------------------------------------------------------------------

def topic_counts(spark, base):
    return agg.topic_counts(_subs(spark, base))


def section_totals(spark, base):
    return agg.section_totals(_subs(spark, base))


def number_topics(spark, base):
    return agg.number_topics(agg.topic_counts(_subs(spark, base)))


def distinct_rows(spark, base):
    return agg.distinct_rows(read_table(spark, base, "poster_list"))


def collect_sorted_set(spark, base):
    return agg.collect_sorted_set(read_table(spark, base, "poster_list"), "record_id", "title", "titles")


def ordered_concat(spark, base):
    order = documents.publication_order(_prepared(spark, base))
    return agg.ordered_concat(order, ["chapter", "topic"], "pub_id", "pos", ", ", target="ids")


def key_frequency(spark, base):
    return agg.key_frequency(_subs(spark, base), "panel")


def duplicate_profile(spark, base):
    return agg.duplicate_profile(_lists(spark, base))


def key_coverage(spark, base):
    return agg.key_coverage(_subs(spark, base), _lists(spark, base))


def label_by_membership(spark, base):
    return agg.label_by_membership(_subs(spark, base).select("record_id"), read_table(spark, base, "oral_list"))


def topic_distribution(spark, base):
    labelled = agg.label_by_membership(_subs(spark, base).select("record_id", "topic"),
                                       read_table(spark, base, "oral_list"))
    return agg.topic_distribution(labelled)


# Contributors -----------------------------------------------------------------------------

def extract_contributors(spark, base):
    return _contributors(spark, base).select("record_id", "first_pos", "full_name", "short_name", "affiliation")


def number_contributors(spark, base):
    return _contributors(spark, base).select("record_id", "first_pos", "contrib_id")


def number_affiliations(spark, base):
    return _contributors(spark, base).select("record_id", "first_pos", "aff_id")


def flag_corresponding(spark, base):
    return _contributors(spark, base).select("record_id", "first_pos", "is_corresponding")


def build_contributors(spark, base, out_dir: str | None = None):
    stored = run.store_contributors(_contributors(spark, base), out_dir or work_dir(spark, "contributors"))
    return stored.select("record_id", "contrib_id", "full_name", "short_name", "affiliation", "aff_id",
                         "is_corresponding")


def suspect_names(spark, base):
    return contrib.suspect_names(_contributors(spark, base))


def unnest_contributors(spark, base):
    nested = contrib.with_contributors(_subs(spark, base)).select("record_id", "contributors")
    return contrib.unnest_contributors(nested)


def standardize_names(spark, base):
    return contrib.standardize_names(_contributors(spark, base))


def index_names(spark, base):
    return contrib.index_names(_contributors(spark, base))


def citation_names(spark, base):
    return contrib.citation_names(_contributors(spark, base))


def record_metadata(spark, base):
    return contrib.record_metadata(_subs(spark, base))


def bylines(spark, base):
    return contrib.bylines(_subs(spark, base))


def nest_children(spark, base):
    return contrib.nest_children(_subs(spark, base))


def attach_bylines(spark, base):
    return documents.attach_bylines(_prepared(spark, base))


def missing_corresponding_author(spark, base):
    return audits.missing_corresponding_author(contrib.with_contributors(_subs(spark, base)))


def incomplete_records(spark, base):
    return audits.incomplete_records(_subs(spark, base))


# Documents --------------------------------------------------------------------------------

def publication_order(spark, base):
    return documents.publication_order(_prepared(spark, base))


def build_anchors(spark, base):
    return documents.build_anchors(_prepared(spark, base))


def record_blocks(spark, base):
    return documents.record_blocks(_prepared(spark, base))


def _publish(spark, base, name, out_dir):
    return run.publish(_prepared(spark, base), out_dir or work_dir(spark, "documents"), name)


def publish_table_of_contents(spark, base, out_dir: str | None = None):
    return _publish(spark, base, "contents", out_dir)


def publish_author_index(spark, base, out_dir: str | None = None):
    return _publish(spark, base, "index", out_dir)


def publish_body(spark, base, out_dir: str | None = None):
    return _publish(spark, base, "body", out_dir)


def publish_xml_dump(spark, base, out_dir: str | None = None):
    return _publish(spark, base, "dump", out_dir)


def document_sink(spark, base, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "documents")
    _publish(spark, base, "contents", out_dir)
    return read_document(spark, f"{out_dir}/contents")


def document_outline(spark, base, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "documents")
    _publish(spark, base, "body", out_dir)
    return documents.document_outline(spark, f"{out_dir}/body")


def link_integrity_check(spark, base, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "documents")
    for name in ("contents", "index", "body"):
        _publish(spark, base, name, out_dir)
    return documents.link_integrity_check(spark, {name: f"{out_dir}/{name}" for name in ("contents", "index", "body")})


def proceedings_run(spark, base, out_dir: str | None = None):
    return run.proceedings_run(_subs(spark, base), out_dir or work_dir(spark, "proceedings"))


def corrected_edition(spark, base, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "corrected-edition")
    return editorial.corrected_edition(_subs(spark, base), _retracted(spark, base, out_dir), out_dir)


def sql_views(spark, base):
    names = run.register_views(spark, _subs(spark, base))
    counts = " UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS n_rows FROM {v}" for v in names)
    summary = ("SELECT concat('chapter_summary:', c.chapter) AS view_name, count(s.topic) AS n_rows "
               "FROM (SELECT DISTINCT chapter FROM prepared_submissions WHERE chapter IS NOT NULL) c, "
               "LATERAL chapter_summary(c.chapter) s GROUP BY c.chapter")
    return spark.sql(f"{counts} UNION ALL {summary}")


# Exports ----------------------------------------------------------------------------------

def _deliveries(spark, base, out_dir) -> DataFrame:
    """The delivered rows, parsed once and stored beside the records that can't be loaded."""
    loaded = csv_exports.load_exports(read_table(spark, base, "submission_exports"))
    store_table(loaded.quarantine, f"{out_dir}/quarantine")
    return store_table(loaded.rows, f"{out_dir}/delivered")


def _retracted(spark, base, out_dir) -> DataFrame:
    return exports.retract_withdrawn(_subs(spark, base), _deliveries(spark, base, out_dir),
                                     read_table(spark, base, "withdrawals"))


def load_export_csv(spark, base, out_dir: str | None = None):
    return _deliveries(spark, base, out_dir or work_dir(spark, "exports"))


def export_quarantine(spark, base):
    return csv_exports.load_exports(read_table(spark, base, "submission_exports")).quarantine


def merge_export_batches(spark, base, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "merge")
    merged = exports.merge_export_batches(_subs(spark, base), _deliveries(spark, base, out_dir))
    return store_table(merged.select(*SUBMISSION_COLUMNS), f"{out_dir}/submissions")


def retract_withdrawn_works(spark, base, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "retract")
    return store_table(_retracted(spark, base, out_dir), f"{out_dir}/submissions")


def export_change_log(spark, base, out_dir: str | None = None):
    return exports.change_log(_subs(spark, base), _deliveries(spark, base, out_dir or work_dir(spark, "changes")))


# Editors' tables --------------------------------------------------------------------------

def problem_reports(spark, base, out_dir: str | None = None):
    return editorial.problem_reports(_subs(spark, base), export_quarantine(spark, base),
                                     out_dir or work_dir(spark, "problems"))


def poster_area_schedule(spark, base):
    return editorial.poster_area_schedule(_subs(spark, base))


def repair_text_encoding(spark, base):
    return editorial.repair_text_encoding(_subs(spark, base))


def affiliation_canonical_names(spark, base):
    return editorial.affiliation_canonical_names(_contributors(spark, base))


def author_disambiguation(spark, base):
    """Author index keys of this and earlier editions that mean one person, with the evidence."""
    earlier = read_table(spark, base, "past_authors").select(contrib.clean_part(F.col("full_name")).alias("full_name"))
    return people.merge_author_keys(_contributors(spark, base).select("full_name").unionByName(earlier))


def presenter_double_bookings(spark, base):
    return people.presenter_double_bookings(_subs(spark, base))


def complete_submissions(spark, base, out_dir: str | None = None):
    completed = sections.complete_submissions(_subs(spark, base), list(_lists(spark, base).values()),
                                              read_table(spark, base, "withdrawals"))
    return store_table(completed, f"{out_dir or work_dir(spark, 'complete')}/completed_submissions")


def structured_abstracts(spark, base):
    return sections.structured_abstracts(_subs(spark, base))


def related_works(spark, base):
    return similarity.related_works(_subs(spark, base))


def poster_area_plan(spark, base):
    return poster_plan.poster_area_plan(_subs(spark, base))


def subject_index(spark, base, out_dir: str | None = None):
    """The phrases of the subject index with the works that use them; also written as a document."""
    return editorial.subject_index(_subs(spark, base), out_dir or work_dir(spark, "subject-index"))


def printed_edition(spark, base, out_dir: str | None = None):
    return printed.printed_edition(_subs(spark, base), out_dir or work_dir(spark, "printed"))


def submission_history(spark, base, out_dir: str | None = None):
    out_dir = out_dir or work_dir(spark, "history")
    history = exports.submission_history(_subs(spark, base), _deliveries(spark, base, out_dir), read_table(spark, base, "withdrawals"))
    return store_table(history, f"{out_dir}/history")


# Audits -----------------------------------------------------------------------------------

def conflicting_duplicates(spark, base):
    return audits.conflicting_duplicates(_lists(spark, base))


def control_char_audit(spark, base):
    return audits.control_char_audit(_subs(spark, base))


def heading_frequency(spark, base):
    return audits.heading_frequency(_subs(spark, base))


def list_modality_mismatch(spark, base):
    return audits.list_modality_mismatch(_subs(spark, base), _lists(spark, base), PRESENTATION_LISTS)


def list_submission_mismatch(spark, base):
    return audits.list_submission_mismatch(_subs(spark, base), _lists(spark, base))


def orphan_list_records(spark, base):
    return audits.orphan_list_records(_subs(spark, base), _lists(spark, base))


def panel_count_reconciliation(spark, base):
    freq = agg.key_frequency(_subs(spark, base), "panel")
    return audits.panel_count_reconciliation(read_table(spark, base, "panel_counts"), freq)


def sheet_total_check(spark, base):
    return audits.sheet_total_check(read_table(spark, base, "panel_counts"))


def invalid_emails(spark, base):
    return audits.invalid_emails(_subs(spark, base))


def column_null_profile(spark, base):
    return audits.column_null_profile(_subs(spark, base))


def room_schedule_conflicts(spark, base):
    return audits.room_schedule_conflicts(_subs(spark, base))


def session_program(spark, base):
    subs = _subs(spark, base)
    return audits.session_program(prep.assign_public_ids(subs))


def duplicate_titles(spark, base):
    return audits.duplicate_titles(_subs(spark, base))


def country_distribution(spark, base):
    return audits.country_distribution(_subs(spark, base))


def affiliation_frequency(spark, base):
    return audits.affiliation_frequency(_contributors(spark, base))


def source_audit_report(spark, base):
    return audits.source_audit_report(_subs(spark, base), _lists(spark, base))


# Analytics --------------------------------------------------------------------------------

def author_productivity(spark, base):
    return analytics.author_productivity(_contributors(spark, base))


def top_authors(spark, base):
    return analytics.top_authors(analytics.author_productivity(_contributors(spark, base)))


def coauthor_components(spark, base):
    return analytics.coauthor_components(_contributors(spark, base))


def approx_distinct_authors(spark, base):
    subs = prep.recode_category(_subs(spark, base))
    contributors = contrib.contributor_rows(contrib.with_contributors(subs), keep=("record_id", "chapter"))
    return analytics.approx_distinct_authors(contributors, subs.select("chapter"))


def abstract_length_quantiles(spark, base):
    return analytics.abstract_length_quantiles(_subs(spark, base))


def near_duplicate_abstracts(spark, base):
    return analytics.near_duplicate_abstracts(_subs(spark, base))


__all__ = [n for n in dir() if not n.startswith("_")]
