"""Each query with a SQL statement of its result is compared with DuckDB over the same tables.

The comparison ignores row order (order is checked separately where it matters) and is run on
the sf0.01 tables and on the small table set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from galley.operators import aggregates, audits, prepare
from galley.plans import documents, jobs

TABLES = ("submissions", "oral_list", "poster_list", "panel_counts", "submission_exports")

CASES = {
    "topic_counts": (jobs.topic_counts, aggregates.TOPIC_COUNTS_SQL),
    "section_totals": (jobs.section_totals, aggregates.SECTION_TOTALS_SQL),
    "number_topics": (jobs.number_topics, aggregates.NUMBER_TOPICS_SQL),
    "distinct_rows": (jobs.distinct_rows, aggregates.DISTINCT_ROWS_SQL),
    "collect_sorted_set": (jobs.collect_sorted_set, aggregates.COLLECT_SORTED_SET_SQL),
    "key_frequency": (jobs.key_frequency, aggregates.KEY_FREQUENCY_SQL),
    "duplicate_profile": (jobs.duplicate_profile, aggregates.DUPLICATE_PROFILE_SQL),
    "key_coverage": (jobs.key_coverage, aggregates.KEY_COVERAGE_SQL),
    "label_by_membership": (jobs.label_by_membership, aggregates.LABEL_BY_MEMBERSHIP_SQL),
    "topic_distribution": (jobs.topic_distribution, aggregates.TOPIC_DISTRIBUTION_SQL),
    "recode_category": (jobs.recode_category, prepare.RECODE_CATEGORY_SQL),
    "filter_chapter": (jobs.filter_chapter, prepare.FILTER_POSTER_CHAPTER_SQL),
    "lookup_records": (jobs.lookup_records, prepare.LOOKUP_ORAL_LISTED_SQL),
    "update_from": (jobs.update_from, prepare.UPDATE_TOPIC_FROM_POSTER_LIST_SQL),
    "conflicting_duplicates": (jobs.conflicting_duplicates, audits.CONFLICTING_DUPLICATES_SQL),
    "list_submission_mismatch": (jobs.list_submission_mismatch, audits.LIST_SUBMISSION_MISMATCH_SQL),
    "orphan_list_records": (jobs.orphan_list_records, audits.ORPHAN_LIST_RECORDS_SQL),
    "column_null_profile": (jobs.column_null_profile, audits.COLUMN_NULL_PROFILE_SQL),
    "invalid_emails": (jobs.invalid_emails, audits.INVALID_EMAILS_SQL),
    "country_distribution": (jobs.country_distribution, audits.COUNTRY_DISTRIBUTION_SQL),
    "room_schedule_conflicts": (jobs.room_schedule_conflicts, audits.ROOM_SCHEDULE_CONFLICTS_SQL),
    "control_char_audit": (jobs.control_char_audit, audits.CONTROL_CHAR_AUDIT_SQL),
    "heading_frequency": (jobs.heading_frequency, audits.HEADING_FREQUENCY_SQL),
    "panel_count_reconciliation": (jobs.panel_count_reconciliation, audits.PANEL_COUNT_RECONCILIATION_SQL),
    "list_modality_mismatch": (jobs.list_modality_mismatch, audits.LIST_MODALITY_MISMATCH_SQL),
    "source_audit_report": (jobs.source_audit_report, audits.SOURCE_AUDIT_REPORT_SQL),
    "assign_public_ids": (jobs.assign_public_ids, prepare.PUBLIC_IDS_SQL),
    "publication_order": (jobs.publication_order, documents.PUBLICATION_ORDER_SQL),
    "ordered_concat": (jobs.ordered_concat, documents.ORDERED_CONCAT_SQL),
    "unique_key_check": (jobs.unique_key_check, prepare.UNIQUE_KEY_CHECK_SQL),
    "duplicate_titles": (jobs.duplicate_titles, audits.DUPLICATE_TITLES_SQL),
    "sheet_total_check": (jobs.sheet_total_check, audits.SHEET_TOTAL_CHECK_SQL),
}


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, duck_rows):
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:3]}; extra {len(extra)}: {list(extra)[:3]}")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    result = job(spark, folder)
    assert_same_rows(result.collect(), duckdb_rows(folder, sql))
