"""One run of the proceedings: prepared tables, problem reports, the four documents and SQL access.

The run writes the prepared records with their contributors once, then builds every document from
the stored table, so the author lists are parsed once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.operators import contributors as contrib
from galley.operators.aggregates import topic_counts
from galley.operators.prepare import CheckFailed, prepare_submissions, prepared_key_check
from galley.plans import documents
from galley.sources.storage import store_table, write_document

# Document names and the builder of each one's fragment table.
DOCUMENTS = {
    "dump": documents.xml_dump,
    "contents": documents.table_of_contents,
    "index": documents.author_index,
    "body": documents.document_body,
}


def store_prepared(submissions: DataFrame, out_dir: str, strict: bool = False,
                   contributors: bool = False) -> DataFrame:
    """Write the prepared records as ``prepared`` under ``out_dir`` and return them read back.

    Repeated record codes and public identifiers are written as ``repeated_keys`` and records whose
    abstract isn't well formed as ``malformed_markup``; in strict mode either fails the run once both
    are written. With ``contributors``, each record also holds its contributor array.
    """
    prepared = prepare_submissions(submissions)
    prepared = store_table(contrib.with_contributors(prepared) if contributors else prepared, f"{out_dir}/prepared")
    reports = {
        "repeated_keys": prepared_key_check(prepared),
        "malformed_markup": prepared.where(~F.col("well_formed")).select("record_id", "pub_id"),
    }
    stored = {name: store_table(report, f"{out_dir}/{name}") for name, report in reports.items()}
    found = [name for name, report in stored.items() if strict and report.limit(1).count()]
    if found:
        raise CheckFailed(f"see {', '.join(found)} under {out_dir}")
    return prepared


def store_contributors(contributors: DataFrame, out_dir: str) -> DataFrame:
    """Write the contributors table, and as ``suspect_names`` those that name an institution."""
    stored = store_table(contributors, f"{out_dir}/contributors")
    store_table(contrib.suspect_names(stored), f"{out_dir}/suspect_names")
    return stored


def publish(prepared: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write one document under ``out_dir`` and return its fragments, which were sorted once."""
    fragments = DOCUMENTS[name](prepared)
    write_document(fragments, f"{out_dir}/{name}", in_order=True)
    return fragments


def proceedings_run(submissions: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Rebuild the prepared tables and write the four documents; stops at the first failure.

    Returns ``(document, n_fragments)``. Every output is written as a new version of its table
    and every order is total, so a rerun (also after a stop part way) leaves identical tables and
    documents.
    """
    prepared = store_prepared(submissions, out_dir, strict, contributors=True)
    store_contributors(contrib.contributor_rows(prepared), out_dir)
    counts = [(name, publish(prepared, out_dir, name).count()) for name in DOCUMENTS]
    return submissions.sparkSession.createDataFrame(counts, "document string, n_fragments bigint")


# SQL table function over the prepared view: the per-topic summary of one chapter.
CHAPTER_SUMMARY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION chapter_summary(wanted STRING)
RETURNS TABLE (topic STRING, n BIGINT)
RETURN SELECT topic, count(*) AS n FROM prepared_submissions WHERE chapter = wanted GROUP BY topic
"""


def register_views(spark: SparkSession, submissions: DataFrame, prepared: DataFrame | None = None) -> list[str]:
    """Expose the prepared records, contributors, bylines, record blocks and the per-chapter
    topic summary to SQL by name; returns the view names."""
    prepared = prepare_submissions(submissions) if prepared is None else prepared
    views = {
        "prepared_submissions": prepared,
        "contributors": contrib.build_contributors(submissions),
        "bylines": contrib.bylines(submissions),
        "record_blocks": documents.record_blocks(prepared),
        "topic_summary": topic_counts(prepared),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(CHAPTER_SUMMARY_FUNCTION)
    return list(views)
