"""A congress of four invented works, small enough to state every expected result by hand."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from galley.functions.encoding import repair
from galley.operators.prepare import CheckFailed
from galley.plans import editorial, jobs
from galley.sources.storage import read_current
from galley.sources.tables import SUBMISSION_COLUMNS, SUBMISSION_SCHEMA

NB = " "
ORAL, POSTER = "Aprovado para Apresentação Oral", "Aprovado para Pôster Impresso"


def work(record_id, **fields):
    return tuple({"record_id": record_id, **fields}.get(c) for c in SUBMISSION_COLUMNS)


WORKS = [
    work(7, title="Sleep", abstract="a", topic="Sono", modality=ORAL, presented_on=date(2026, 8, 1), room="R1",
         time_slot="14h30", responsible="ANA DE LIMA",
         authors="Ana de Lima//Clínica Sol;Rui Reis/REIS, R./CLINICA SOL;Ana de Lima//Hospital Norte"),
    work(3, title="Pain", abstract="b", topic="Dor", modality=ORAL, presented_on=date(2026, 8, 1), room="R1",
         time_slot="10:30", authors="Rui Reis"),
    work(5, title="Ataxia", abstract="c", topic="Dor", modality=POSTER, panel="12", presented_on=date(2026, 8, 2),
         room="A", authors="Rui Reis//Clinica Sol;Hospital Norte"),
    work(6, title=None, abstract="d", topic=None, modality=POSTER, panel="9", presented_on=date(2026, 8, 2), room="A"),
]


def delivery(file_name, exported, *rows):
    lines = [",".join(SUBMISSION_COLUMNS)] + [",".join(str(v or "") for v in row) for row in rows]
    return file_name, datetime(2026, 7, exported), datetime(2026, 7, exported), "\n".join(lines) + "\n"


@pytest.fixture(scope="module")
def congress(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("congress"))
    spark.createDataFrame(WORKS, SUBMISSION_SCHEMA).write.parquet(f"{base}/submissions.parquet")
    files = [delivery("b.csv", 20, work(3, title="Pain II", modality=ORAL), work("x9", title="bad code")),
             delivery("a.csv", 10, work(3, title="Pain I", modality=ORAL), work(8, title="New", panel="30"))]
    spark.createDataFrame(files, "file_name string, exported_at timestamp, received_at timestamp, content string"
                          ).write.parquet(f"{base}/submission_exports.parquet")
    # Record 3 was delivered again after its notice; 7 was never delivered; 8 left after its delivery.
    notices = [(1, 3, datetime(2026, 7, 15)), (2, 7, datetime(2026, 1, 1)), (3, 8, datetime(2026, 7, 10)),
               (4, None, datetime(2026, 7, 30)), (5, 99, datetime(2026, 7, 30))]
    spark.createDataFrame(notices, "notice_id long, record_id long, withdrawn_at timestamp"
                          ).write.parquet(f"{base}/withdrawals.parquet")
    return base


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_people(spark, congress):
    assert rows(jobs.nest_children(spark, congress)) == [
        (3, ["Rui Reis"]), (5, ["Rui Reis", "Hospital Norte"]), (6, None), (7, ["Ana de Lima", "Rui Reis", "Ana de Lima"])]
    assert rows(jobs.unnest_contributors(spark, congress).where("record_id = 7")) == [
        (7, 1, "Ana de Lima", 1), (7, 2, "Rui Reis", 1), (7, 3, "Ana de Lima", 2)]
    bylines = {r.record_id: r for r in jobs.attach_bylines(spark, congress).collect()}
    assert bylines[7].names == [f"Lima{NB}A<sup>1</sup>", f"Reis{NB}R<sup>1</sup>", f"Lima{NB}A<sup>2</sup>"]
    assert bylines[7].affiliations == ["<sup>1</sup>Clínica Sol", "<sup>2</sup>Hospital Norte"]
    assert bylines[6].names is None and len(bylines) == 4


def test_author_statistics(spark, congress):
    works = {r.index_name: r.n_records for r in jobs.author_productivity(spark, congress).collect()}
    assert works == {f"REIS,{NB}Rui": 3, f"LIMA,{NB}Ana de": 1, f"NORTE,{NB}Hospital": 1}
    assert jobs.top_authors(spark, congress).orderBy("rank").first().index_name == f"REIS,{NB}Rui"


def test_programme_and_poster_map(spark, congress):
    assert rows(jobs.session_program(spark, congress), "seq", "record_id") == [(1, 3), (2, 7)]
    assert rows(jobs.poster_area_schedule(spark, congress)) == [
        (date(2026, 8, 2), "A", 1, "9", [6], [None]), (date(2026, 8, 2), "A", 2, "12", [5], ["Ataxia"])]


def test_poster_map_keeps_repeated_and_missing_panels(spark):
    posters = [work(1, title="x", modality=POSTER, panel="10-a"), work(2, title="y", modality=POSTER, panel=""),
               work(4, title="w", modality=POSTER), work(3, title="z", modality=POSTER, panel="10-a"),
               work(5, title="v", modality=POSTER, panel="B1")]
    got = editorial.poster_area_schedule(spark.createDataFrame(posters, SUBMISSION_SCHEMA))
    assert rows(got, "seq", "panel", "record_ids") == [(1, "B1", [5]), (2, "10-a", [1, 3]), (3, None, [2, 4])]


def test_documents(spark, congress):
    contents = [r.fragment for r in jobs.publish_table_of_contents(spark, congress).orderBy("pos").collect()]
    # Topics in Portuguese order within each chapter, numbered anew, with counts and totals.
    plain = [re.sub("<[^>]*>", "", line) for line in contents]
    assert plain == ["Oral", "- Tema 1 - Dor ... 1 resumos", "- Tema 2 - Sono ... 1 resumos",
                     "(Total na seção: 2 resumos)", "Pôster", "- Tema 1 - Dor ... 1 resumos",
                     "- Tema 2 - Sem tema ... 1 resumos", "(Total na seção: 2 resumos)", "Total geral 4 resumos"]
    anchors = {(r.chapter, r.topic): r for r in jobs.build_anchors(spark, congress).collect()}
    assert set(anchors) == {("Oral", "Sono"), ("Oral", "Dor"), ("Pôster", "Dor")}
    assert anchors["Oral", "Dor"].link == f'<a href="#{anchors["Oral", "Dor"].key}">Dor</a>' == re.search("<a .*</a>", contents[1]).group()
    outline = [r.line for r in jobs.document_outline(spark, congress).orderBy("line_no").collect()]
    shown = [line.split('name="')[1].split('"')[0] for line in outline]
    assert [s for s in shown if len(s) < 16] == ["oral", "TL01", "TL02", "poster", "PO0012", "PO0009"]
    assert jobs.link_integrity_check(spark, congress).count() == 0


def test_documents_replace_earlier_ones(spark, congress, tmp_path):
    for _ in range(2):
        counts = dict(rows(jobs.proceedings_run(spark, congress, str(tmp_path))))
    assert counts == {"dump": 6, "contents": 9, "index": 3, "body": 18}
    assert (tmp_path / "body").is_dir() and (tmp_path / "suspect_names").is_dir()


def test_sql_views(spark, congress):
    sizes = dict(rows(jobs.sql_views(spark, congress)))
    assert sizes["prepared_submissions"] == 4 and sizes["contributors"] == 6 and sizes["bylines"] == 3


def test_institutions(spark, congress):
    assert rows(jobs.affiliation_canonical_names(spark, congress)) == [
        ("CLINICA SOL", "CLINICA SOL", "CLINICA SOL", 1), ("Clinica Sol", "CLINICA SOL", "CLINICA SOL", 1),
        ("Clínica Sol", "CLINICA SOL", "CLINICA SOL", 1), ("Hospital Norte", "HOSPITAL NORTE", "Hospital Norte", 1)]
    assert rows(jobs.affiliation_frequency(spark, congress), "n_records") == [(1,), (2,)]


def test_withdrawals(spark, congress):
    assert rows(jobs.retract_withdrawn_works(spark, congress), "record_id", "title") == [
        (3, "Pain II"), (5, "Ataxia"), (6, None)]


def test_change_log_follows_exports(spark, congress):
    log = jobs.export_change_log(spark, congress)
    assert rows(log.where("field = 'title'"), "record_id", "seq", "old_value", "new_value", "file_name") == [
        (3, 1, "Pain", "Pain I", "a.csv"), (3, 8, "Pain I", "Pain II", "b.csv"), (8, 1, None, "New", "a.csv")]
    assert rows(log.where("record_id = 3"), "seq") == [(i,) for i in range(1, 9)]
    assert rows(log.where("field = 'presented_on'"), "old_value", "new_value") == [("2026-08-01", None)]


def test_problem_reports(spark, congress, tmp_path):
    found = jobs.problem_reports(spark, congress, str(tmp_path))
    assert rows(found) == [("quarantine", "b.csv", "2", "bad_record_id"), ("suspect_name", "5", "2", "Hospital Norte")]
    with pytest.raises(CheckFailed):
        editorial.problem_reports(jobs._subs(spark, congress), jobs.export_quarantine(spark, congress),
                                  str(tmp_path), strict=True)


def test_corrected_edition_lists_what_changed(spark, congress):
    changes = rows(jobs.corrected_edition(spark, congress), "record_id", "status", "old_pub_id", "new_pub_id")
    assert changes == [(3, "changed", f"TL{NB}01", f"TL{NB}01"), (7, "removed", f"TL{NB}02", None)]


def test_only_edited_records_are_compared_as_blocks(spark, congress, tmp_path):
    jobs.corrected_edition(spark, congress, str(tmp_path))
    assert rows(read_current(spark, f"{tmp_path}/edited_records")) == [(3,), (7,)]


def test_text_repair(spark):
    # Made up for the test: text as it looks after a wrong decoding, and correct text that must stay.
    cases = {"Ã§Ã£o": "ção", "SÃ\u0083O": "SÃO", "a \u0096 b": "a – b", "â€“ x": "– x", "Âº": "º", "\u0081": "\u0081",
             "SÃO João": "SÃO João", "Î±Ïƒ": "ασ", "â‰¥ 5": "≥ 5", "plain": "plain", "": ""}
    df = spark.createDataFrame(list(cases.items()), "broken string, expected string")
    assert {r[0]: r[1] for r in df.select("broken", repair(df.broken)).collect()} == cases
