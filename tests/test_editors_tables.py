"""Jobs for editors, compared with plain Python versions on small tables."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from galley.functions.text import ACCENTED, UNACCENTED
from galley.operators import contributors as contrib
from galley.operators import exports, people, sections
from galley.plans import jobs, printed
from galley.sources.tables import LIST_COLUMNS, SUBMISSION_COLUMNS

ACCENTS = str.maketrans(ACCENTED, UNACCENTED)


def fold(s):
    return s.upper().translate(ACCENTS)


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def folder(data_dir):
    """The tables with nulls, repeated rows and repeated keys if there are any, else the smallest ones."""
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def works(spark, folder):
    return rows(spark.read.parquet(f"{folder}/submissions.parquet"))


def test_author_keys(spark, folder):
    past = spark.read.parquet(f"{folder}/past_authors.parquet").where("full_name IS NOT NULL")
    names = [r.full_name for r in jobs.extract_contributors(spark, folder).select("full_name").collect()]
    names += [r.full_name.strip(" ,.;/") for r in past.collect()]
    index = {r.full_name: r.index_name for r in spark.createDataFrame([(n,) for n in set(names) if n], "full_name string")
             .select("full_name", contrib.names.index_name(F.col("full_name")).alias("index_name")).collect()}
    n = Counter(index[name] for name in names if name)

    def form(key, particles=False):
        surname, _, given = unicodedata.normalize("NFC", key).rpartition(",")
        return fold(surname), tuple(fold(w) for w in given.split()
                                    if particles or w.upper() not in ("DE", "DA", "DO", "DOS", "DAS") and w != "e")

    forms = {form(k) for k in n}
    person = {}
    for surname, given in forms:
        fits = [(s, g) for s, g in forms if s == surname and len(g) == len(given) and all(len(w) > 1 for w in g)
                and all(b == a or len(a) == 1 and b.startswith(a) for a, b in zip(given, g))]
        person[surname, given] = fits[0] if any(len(w) == 1 for w in given) and len(fits) == 1 else (surname, given)
    groups = defaultdict(list)
    for k in n:
        groups[person[form(k)]].append(k)
    want = set()
    for keys in groups.values():
        best = min(keys, key=lambda k: (-n[k], k))
        for k in keys:
            why = ("none" if k == best else "accents" if form(k, True) == form(best, True)
                   else "particle" if form(k) == form(best) else "initial")
            want.add((k, best, why, n[k]))
    got = [tuple(r) for r in jobs.author_disambiguation(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def minutes(s):
    h, m = re.fullmatch(r"(\d{1,2})(?:[:h](\d\d))?", s).groups()
    return int(h) * 60 + int(m or 0)


def test_double_bookings(spark, folder, works):
    by_day = defaultdict(list)
    for w in works:
        slot = re.match(r"(\d{1,2}(?:[:h]\d\d)?)(?: *h? *- *h? *(\d{1,2}(?:[:h]\d\d)?))?", w["time_slot"] or "")
        key = " ".join(fold(w["presenter"] or "").split())
        if slot and key and w["presented_on"]:
            start = minutes(slot[1])
            end = minutes(slot[2]) if slot[2] and minutes(slot[2]) > start else start + 60
            by_day[key, w["presented_on"]].append((start, end, w["record_id"]))
    want = set()
    for (key, day), slots in by_day.items():
        groups = []
        for s in sorted(slots):
            joined = [g for g in groups if any(s[0] < o[1] and o[0] < s[1] for o in g)]
            groups = [g for g in groups if g not in joined] + [[s, *(o for g in joined for o in g)]]
        want |= {(key, day, min(s[0] for s in g), max(s[1] for s in g), tuple(sorted(s[2] for s in g))) for g in groups if len(g) > 1}
    got = {(r[0], r[1], r[2], r[3], tuple(r[4])) for r in jobs.presenter_double_bookings(spark, folder).collect()}
    assert got == want


def test_sections_give_the_abstract_back(spark, folder, works):
    parts = defaultdict(list)
    for r in rows(jobs.structured_abstracts(spark, folder)):
        assert r["heading"] is None or r["heading_key"] == fold(r["heading"])
        parts[r["record_id"]].append((r["seq"], ("" if r["heading"] is None else r["heading"] + ":") + r["body"]))
    for w in works:
        own = sorted(parts.get(w["record_id"], []))
        assert "".join(p for _, p in own) == (w["abstract"] or "") and [s for s, _ in own] == list(range(1, len(own) + 1))


def test_sections_by_hand(spark):
    texts = ["Aim: a. Case Report: b\nnot one here: c", "  Aim: only", "no heading", "", None, "x.Aim: joined", "Aim:\nAim: twice"]
    df = spark.createDataFrame(list(enumerate(texts)), "record_id long, abstract string")
    got = {(r.record_id, r.seq): (r.heading, r.body) for r in sections.structured_abstracts(df).collect()}
    assert got == {(0, 1): ("Aim", " a. "), (0, 2): ("Case Report", " b\n"), (0, 3): ("not one here", " c"), (1, 1): (None, "  "),
                   (1, 2): ("Aim", " only"), (2, 1): (None, "no heading"), (5, 1): (None, "x.Aim: joined"),
                   (6, 1): ("Aim", "\n"), (6, 2): ("Aim", " twice")}


def test_completed_submissions(spark, folder, works):
    votes = defaultdict(Counter)
    listed = set()
    for name in ("oral_list", "poster_list"):
        for r in rows(spark.read.parquet(f"{folder}/{name}.parquet")):
            if r["record_id"] is not None:
                listed.add(r["record_id"])
                for c in LIST_COLUMNS[1:]:
                    votes[r["record_id"], c][r[c]] += r[c] is not None
    withdrawn = {r.record_id for r in spark.read.parquet(f"{folder}/withdrawals.parquet").collect()}

    def value(i, c):
        return min(((-n, v) for v, n in votes[i, c].items() if v is not None), default=(0, None))[1]

    want = []
    known = {w["record_id"] for w in works}
    for w, source in [(w, "submissions") for w in works] + [({"record_id": i}, "lists") for i in listed - known - withdrawn]:
        filled = [c for c in LIST_COLUMNS[1:] if w.get(c) is None and value(w["record_id"], c) is not None]
        full = {c: value(w["record_id"], c) if c in filled else w.get(c) for c in SUBMISSION_COLUMNS}
        want.append((*full.values(), source, tuple(filled)))
    got = [(*r[:-1], tuple(r[-1])) for r in jobs.complete_submissions(spark, folder).collect()]
    assert Counter(got) == Counter(want)


def test_history_agrees_with_the_table_at_any_time(spark, folder, tmp_path):
    history = jobs.submission_history(spark, folder, str(tmp_path)).cache()
    subs, notices = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("submissions", "withdrawals"))
    delivered = jobs.load_export_csv(spark, folder)
    times = sorted({r[0] for r in delivered.select("exported_at").union(notices.select("withdrawn_at")).distinct().collect()})
    for moment in [datetime(1990, 1, 1), times[len(times) // 3], times[2 * len(times) // 3]]:
        want = exports.retract_withdrawn(subs, delivered.where(F.col("exported_at") <= moment), notices.where(F.col("withdrawn_at") <= moment))
        assert Counter(exports.submissions_as_of(history, moment).collect()) == Counter(want.collect())
    assert Counter(history.where("valid_to IS NULL").select(*SUBMISSION_COLUMNS).collect()) == Counter(
        jobs.retract_withdrawn_works(spark, folder).collect())
    periods = defaultdict(list)
    for r in history.collect():
        periods[r.record_id].append(r)
    for own in periods.values():
        own.sort(key=lambda r: r.version)
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        for a, b in zip(own, own[1:]):
            assert a.valid_to <= b.valid_from and (a.valid_to < b.valid_from or a[4:] != b[4:])


def test_subject_index(spark, folder, works):
    uses, words_in_all = defaultdict(Counter), 0
    for w in works:
        for t in (w["title"], w["abstract"]):
            found = list(re.finditer(r"[^\W_]+", unicodedata.normalize("NFC", t or "").lower()))
            t = unicodedata.normalize("NFC", t or "").lower()
            is_word = [any(c.isalpha() for c in m[0]) for m in found]
            words_in_all += sum(is_word)
            for i in range(len(found)):
                for j in range(i, min(i + 4, len(found))):
                    if not is_word[j] or j > i and not re.fullmatch(r"[\s\-‐‑]+", t[found[j - 1].end():found[j].start()]):
                        break
                    uses[" ".join(m[0] for m in found[i:j + 1])][w["record_id"]] += 1
    f = {p: sum(n.values()) / words_in_all for p, n in uses.items()}
    score = {}
    for p, n in uses.items():
        w = p.split()
        if len(w) > 1 and len(n) >= 5:
            s = min(math.log(f[p] / (f[" ".join(w[:i])] * f[" ".join(w[i:])])) / -math.log(f[p]) for i in range(1, len(w)))
            if s >= 0.3:
                score[p] = s
    entries = {p for p in score if not any(f" {p} " in f" {q} " and p != q and f[p] == f[q] for q in score)}
    got = rows(jobs.subject_index(spark, folder))
    assert {(r["phrase"], r["record_id"], r["n"]) for r in got} == {(p, i, n) for p in entries for i, n in uses[p].items()}
    assert len(got) == sum(len(uses[p]) for p in entries) and all(abs(r["score"] - score[r["phrase"]]) < 1e-9 for r in got)


def test_printed_pages(spark, folder, works, tmp_path):
    for _ in range(2):
        got = {r.record_id: (r.first_page, r.last_page) for r in jobs.printed_edition(spark, folder, str(tmp_path)).collect()}
    blocks = {r.record_id: r.block for r in jobs.record_blocks(spark, folder).collect()}
    page, used, before, want = 0, 60, (), {}
    for r in jobs.publication_order(spark, folder).orderBy("pos").collect():
        texts = re.findall(r'<p class="[^"]*"/>|<p class="[^"]*">(.*?)</p>', blocks[r.record_id], re.S)
        assert len(texts) == 7
        lines = sum(max(1, -(-len(re.sub("&(amp|lt|gt);", "x", re.sub("<[^>]*>", "", t))) // 100)) for t in texts)
        new_chapter = not before or before[0] != r.chapter
        headings = 2 if new_chapter else int(before[1] != r.topic)
        height, before = headings + lines, (r.chapter, r.topic)
        if new_chapter or used + height > 60:
            page, used = page + 1, 0
        want[r.record_id] = page + (used + headings) // 60, page + (used + height - 1) // 60
        page, used = page + (used + height - 1) // 60, (used + height - 1) % 60 + 1
    assert got == want
    body = [r.line for r in jobs.read_document(spark, f"{tmp_path}/printed-body").orderBy("line_no").collect()]
    numbers = [i for i, line in enumerate(body) if re.fullmatch("— [0-9]+ —", line)]
    assert [int(body[i].split()[1]) for i in numbers] == list(range(1, page + 1))
    assert max(b - a for a, b in zip(numbers, [*numbers[1:], len(body)])) <= 61


def test_records_are_ordered_before_their_lines_are_cut(spark, small, tmp_path):
    body = printed.printed_body(printed.lay_out(jobs._subs(spark, small), str(tmp_path)))
    plan = body._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate") < plan.index("RepartitionByExpression")


def test_page_breaks_do_not_depend_on_the_runs(spark, small, monkeypatch, tmp_path):
    whole = {tuple(r) for r in jobs.printed_edition(spark, small, str(tmp_path / "a")).collect()}
    monkeypatch.setattr(printed, "RECORDS_PER_RUN", 7)
    assert {tuple(r) for r in jobs.printed_edition(spark, small, str(tmp_path / "b")).collect()} == whole


def likeness(works):
    texts = {w["record_id"]: Counter(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", f"{w['title'] or ''} {w['abstract'] or ''}").lower()))
             for w in works}
    d = Counter(word for t in texts.values() for word in t)
    vectors = {}
    for i, t in texts.items():
        v = {word: n * math.log(len(texts) / d[word]) for word, n in t.items()}
        length = math.sqrt(sum(x * x for x in v.values()))
        vectors[i] = {word: x / length for word, x in v.items() if x} if length else {}
    return lambda a, b: sum(x * vectors[b].get(word, 0) for word, x in vectors[a].items())


def test_poster_areas(spark, folder, works):
    plan = {r.record_id: r for r in jobs.poster_area_plan(spark, folder).collect()}
    posters = {w["record_id"]: w for w in works if w["modality"] == "Aprovado para Pôster Impresso" and w["presented_on"]}
    assert set(plan) == set(posters)
    days = defaultdict(list)
    for w in posters.values():
        assert plan[w["record_id"]].presented_on == w["presented_on"]
        days[w["presented_on"]].append(w)
    order = {r.record_id: r.pos for r in jobs.publication_order(spark, folder).collect()}
    like = likeness(works)
    planned, plain = defaultdict(list), defaultdict(list)
    for day, own in days.items():
        rooms = {w["room"] for w in own} - {None}
        most = -(-len(own) // max(1, len(rooms)))
        for i, w in enumerate(sorted(own, key=lambda w: order[w["record_id"]])):
            area = plan[w["record_id"]].area
            assert area in rooms or not rooms and area is None
            planned[day, area].append(w["record_id"])
            plain[day, i // most].append(w["record_id"])
        assert all(len(v) <= most for (d, a), v in planned.items() if d == day and a is not None)

    def cohesion(areas):
        pairs = [like(a, b) for v in areas.values() for a in v for b in v if a < b]
        return sum(pairs) / max(1, len(pairs))

    assert cohesion(planned) >= 1.05 * cohesion(plain)


def test_authors_by_hand(spark):
    """One case for each kind of evidence, and an initial that two names fit."""
    names = ["Ana de Lima", "Ana de Lima", "Ana Lima", "ANA DE LÍMA", "A Lima", "Rui B Reis", "Rui Bento Reis", "Rui Braga Reis", "V Sol", "Vera Sol", "Vera Sol", "", None]
    got = {r.index_name.replace("\u00a0", " "): (r.canonical_name.replace("\u00a0", " "), r.evidence, r.n)
           for r in people.merge_author_keys(spark.createDataFrame([(n,) for n in names], "full_name string")).collect()}
    assert got == {"LIMA, Ana de": ("LIMA, Ana de", "none", 2), "LIMA, Ana": ("LIMA, Ana de", "particle", 1), "LÍMA, Ana de": ("LIMA, Ana de", "accents", 1),
                   "LIMA, A": ("LIMA, Ana de", "initial", 1), "REIS, Rui B": ("REIS, Rui B", "none", 1), "REIS, Rui Bento": ("REIS, Rui Bento", "none", 1),
                   "REIS, Rui Braga": ("REIS, Rui Braga", "none", 1), "SOL, V": ("SOL, Vera", "initial", 1), "SOL, Vera": ("SOL, Vera", "none", 2)}
