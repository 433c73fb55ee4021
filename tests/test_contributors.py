"""Contributor parsing, numbering, flags and names, checked against a plain-Python version of the
same rules over whole table sets and over hand-built odd author lists."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from galley.functions import names
from galley.functions.text import ACCENTED, UNACCENTED
from galley.operators import contributors as contrib

NBSP = "\u00a0"
_FOLD = str.maketrans(ACCENTED, UNACCENTED)


def fold(v):
    return None if v is None else v.upper().translate(_FOLD)


def parse_authors(authors, responsible):
    """The contributor rules, one record at a time."""
    if authors is None:
        return []
    body = re.sub(r"^;+|;+\Z", "", authors)
    parsed = []
    for pos, entry in enumerate(body.split(";"), start=1):
        entry = re.sub(r"^/+|/+\Z", "", re.sub(r"^ +| +\Z", "", entry))
        parts = entry.split("/")

        def part(k):
            if k >= len(parts):
                return None
            return re.sub(r"^[ ,.;/]+|[ ,.;/]+\Z", "", parts[k])

        full, short, aff = part(0), part(1), part(2)
        if full:
            parsed.append((pos, full, short, aff))
    unique, seen = [], set()
    for row in parsed:
        if row[1:] not in seen:
            seen.add(row[1:])
            unique.append(row)
    affs = sorted({fold(r[3]) for r in unique if r[3] is not None})
    key = fold(responsible)
    out = []
    for i, (pos, full, short, aff) in enumerate(unique, start=1):
        aff_id = len(affs) + 1 if aff is None else affs.index(fold(aff)) + 1
        out.append((pos, full, short, aff, i, aff_id, key is not None and key == fold(full)))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def submissions(request, spark, data_dir):
    path = os.path.join(data_dir, request.param, "submissions.parquet")
    return spark.read.parquet(path)


def test_contributor_table_matches_rules(submissions):
    got = sorted(tuple(r) for r in contrib.build_contributors(submissions).select(
        "record_id", "first_pos", "full_name", "short_name", "affiliation", "contrib_id", "aff_id",
        "is_corresponding").collect())
    want = sorted((r.record_id, *c) for r in submissions.select("record_id", "authors", "responsible").collect()
                  for c in parse_authors(r.authors, r.responsible))
    assert got == want


def test_odd_author_lists(spark):
    # Made-up author lists covering the awkward shapes of the packed format.
    rows = [
        (1, ";Ana Lima/LIMA, A./Hosp. A.;;Rui Sá//Univ. B;Ana Lima/LIMA, A./Hosp. A.;", "ANA LIMA"),
        (2, "/Carla Dias/Dias C/Inst C/extra", None),
        (3, " ; ; ", "x"),
        (4, None, "y"),
        (5, "João Mendes/João Mendes/hosp. a.;Maria/M/HOSP. A.;Zé/Z", "joao mendes"),
    ]
    df = spark.createDataFrame(rows, "record_id long, authors string, responsible string")
    got = {}
    for r in contrib.build_contributors(df).collect():
        got.setdefault(r.record_id, []).append((r.first_pos, r.full_name, r.short_name, r.affiliation,
                                                r.contrib_id, r.aff_id, r.is_corresponding))
    for rid, authors, resp in rows:
        assert sorted(got.get(rid, [])) == parse_authors(authors, resp), rid
    assert [c[1] for c in sorted(got[1])] == ["Ana Lima", "Rui Sá"]
    assert sorted(got[1])[0][6] is True
    assert 3 not in got and 4 not in got


def test_bylines_number_affiliations_once(spark):
    # Made-up record: two people share an affiliation, one has none.
    df = spark.createDataFrame(
        [(1, "ana lima/LIMA, A./univ x;Rui Sá//UNIV X;Eva Reis//", None)],
        "record_id long, authors string, responsible string")
    row = contrib.bylines(df).collect()[0]
    assert row.names == [f"Lima{NBSP}A<sup>1</sup>", f"Sá{NBSP}R<sup>1</sup>", f"Reis{NBSP}E"]
    assert row.affiliations == ["<sup>1</sup>Univ X"]


@pytest.mark.parametrize("raw, expected", [
    ("JOÃO DA SILVA", "João da Silva"),
    ("maria de souza UFMG", "Maria de Souza UFMG"),
    ("ana-clara d'ávila", "Ana-Clara D'Ávila"),
    ("  PEDRO   dos  santos. ", " PEDRO dos Santos "),
    ("Luiz F.", "Luiz F "),
])
def test_standardize_name(spark, raw, expected):
    got = spark.range(1).select(names.standardize_name(F.lit(raw)).alias("v")).collect()[0].v
    assert got == expected


@pytest.mark.parametrize("full, short, expected", [
    ("Maria Clara de Souza", None, f"Souza{NBSP}MC"),
    ("Maria Clara", "SOUZA, M.C.", f"Souza{NBSP}MC"),
    ("Maria Clara", "", f"Clara{NBSP}M"),
    ("Maria Clara", " maria clara ", f"Clara{NBSP}M"),
    ("Madonna", None, f"Madonna{NBSP}?"),
    ("Ana do Carmo e Silva", None, f"Silva{NBSP}ADCE"),
])
def test_citation_name(spark, full, short, expected):
    got = spark.range(1).select(names.citation_name(F.lit(full), F.lit(short).cast("string")).alias("v")) \
        .collect()[0].v
    assert got == expected


def test_index_name(spark):
    got = spark.range(1).select(names.index_name(F.lit("joão da silva")).alias("v")).collect()[0].v
    assert got == f"SILVA,{NBSP}João da"


def test_has_contributors_matches_parse(submissions, spark):
    got = {r.record_id: r.has for r in submissions.select(
        "record_id", contrib.has_contributors(F.col("authors")).alias("has")).collect()}
    want = {r.record_id: bool(parse_authors(r.authors, None))
            for r in submissions.select("record_id", "authors").collect()}
    assert got == want
    # Made-up author lists at the edges of the rule.
    odd = ["/ /x", " / name", "//  ,. x/aff", ";;", " , . /aff", "\tname", ";/;", "a", None, ""]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(odd)], "record_id long, authors string")
    flags = [r.has for r in df.select("record_id", contrib.has_contributors(F.col("authors")).alias("has"))
             .orderBy("record_id").collect()]
    assert flags == [bool(parse_authors(a, None)) for a in odd]
