"""Licences, spelling variants and ranked search, each against a plain Python version."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from llm.conftest import prose

from galley.llm import ranking, variants
from galley.llm.licenses import PHRASES, evaluate, scan_licenses
from galley.llm.ranking import rank_documents
from galley.llm.variants import group_variants


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_license_phrases(spark, documents, odd):
    rng = random.Random(3)
    parts = ["MIT License", "mit\n# license", "Apache  LICENSE", "general public license", "Lesser General", "mit", "license", "é", "x-1", "..."]
    docs = odd.union(documents([(100 + i, rng.choice(" \n").join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(60)]))
    got = scan_licenses(docs).collect()
    rows = docs.collect()
    assert len(got) == len(rows)
    for r, d in zip(got, rows):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(d.text))
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.doc_id, r.n_words, r.n_base) == (d.doc_id, len(words), len(at))
        assert (r.first_word, r.last_word) == (min(at, default=(None,))[0], max(at, default=(None,))[0])
        assert r.base_labels == ",".join(sorted({label for _, label in at})) and 0 <= r.score <= 1
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


@pytest.mark.parametrize("expression, licences, duty", [
    ("mit", {"mit"}, 0), ("mit or gpl-2.0-only", {"mit", "gpl"}, 0), ("mit and gpl-2.0+", {"mit", "gpl"}, 2),
    ("gpl-2.0-only with classpath-exception-2.0", {"gpl"}, 1), ("mit or apache-2.0 and gpl-3.0-or-later", {"mit", "apache", "gpl"}, 0),
    ("(mit or apache-2.0) and gpl-3.0-only", {"mit", "apache", "gpl"}, 2), ("bsd-3-clause */", {"bsd"}, 0),
    ("cc-by-nc-4.0", {"cc-by-nc"}, 3)])
def test_expressions(expression, licences, duty):
    assert evaluate(expression) == (licences, duty)


@pytest.mark.parametrize("expression", ["", "or mit", "(mit", "mit or", "mit and )", "nonsense", "()", "(" * 50])
def test_broken_expressions(expression):
    assert evaluate(expression) is None


def test_tags_in_texts(documents):
    text = "é // SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;\nLicense-Expression: GPL-2.0-only WITH Bison-exception\n"
    row = scan_licenses(documents([(1, text), (2, "SPDX-License-Identifier:")])).collect()
    assert row[0].labels == "apache,gpl,mit" and row[0].score == 1 and row[0].duty == 1 and len(row[0].expressions) == 2
    assert row[1].labels == "" and row[1].score == 0 and row[1].duty is None


def plain_variants(rows):
    n = Counter()
    for d in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", d.text or ""):
            run = lower(run)
            h = zlib.crc32(f"{'' if d.doc_id is None else d.doc_id}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    out, forms = {}, {}
    for w in n:
        alike = [v for v in n if abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(alike, key=lambda v: (-n[v], v), default=None)
        forms[w] = best if best and n[best] >= 10 * n[w] else None
        out[w] = [n[w], len(alike), n[forms[w]] if forms[w] else None]
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w])
    return out


def test_spelling_variants(documents, odd):
    rng = random.Random(4)
    stems = ["abababab", "zzzzzzz", "comparação", "straßenbahn", "frequent", "frequently", "Ærodrome", "a" * 30]
    texts = []
    for i in range(300):
        words = rng.choices(stems, weights=[1, 1, 4, 2, 300, 20, 3, 1], k=40)
        for k in range(2):
            w = words[k]
            at = rng.randrange(len(w))
            words[k] = rng.choice([w[:at] + w[at + 1:], w[:at] + "eé"[k] + w[at:], w[:at] + "x" + w[at + 1:]])
        texts.append((1000 + i, ", ".join(words)))
    texts += [(2000 + i, " ".join(["sequences"] * 50 + ["sequencs"] * 4 + ["seqencs"] * (i < 3))) for i in range(10)]
    docs = odd.union(documents(texts))
    got = group_variants(docs).collect()
    want = plain_variants(docs.collect())
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want) > 100
    assert any(f and want[f][0] for f, *_ in want.values()), "no chain of forms"


def test_no_words(documents):
    assert group_variants(documents([(1, None), (2, "short")])).count() == 0
    assert group_variants(documents([])).count() == 0


def plain_ranking(docs, items):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counts = [(d.doc_id, Counter(split(d.text))) for d in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in split(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]
    return out


@pytest.mark.parametrize("per_pass, seeds", [(1000, 5000), (7, 20)])
def test_ranking(spark, documents, odd, monkeypatch, per_pass, seeds):
    monkeypatch.setattr(ranking, "QUERIES_PER_PASS", per_pass)
    monkeypatch.setattr(ranking, "SEED_DOCUMENTS", seeds)
    monkeypatch.setattr(ranking, "BUCKET", 16)
    rng = random.Random(6)
    vocabulary = prose(8, 300).split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(150)]
    docs = odd.union(documents([(100 + i, t) for i, t in enumerate([*texts, *texts[:20]])]))
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(20)]
    items += [(30, None), (31, ""), (32, "unheard of"), (33, texts[0].upper()), (33, texts[0]), (None, texts[1]), (34, texts[2] + " " + texts[2])]
    got = rank_documents(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert Counter(map(tuple, got)) == Counter(plain_ranking(docs.collect(), items))


def test_ranking_of_nothing(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert rank_documents(documents([]), items).count() == 0
    assert rank_documents(documents([(1, "a"), (2, "b")]), items.limit(0)).count() == 0
