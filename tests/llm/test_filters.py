import collections
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from llm.conftest import prose
from pyspark.sql import functions as F

from galley.llm import decontamination, jobs, languages, main_text, quality_model, quality_rules, sample_pages, urls


def test_benchmark_items_are_found(documents, spark):
    item = prose(20, 40)
    near = " ".join("changed" if i == 2 else w for i, w in enumerate(item.split()))
    docs = documents([(1, f"{prose(1, 50)} {item.upper()} {prose(2, 9)}"), (2, f"{near} {prose(3, 70)}"), (3, prose(4, 90)), (4, " ".join(item.split()[:20])), (5, None)])
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_passages(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and (found[1, 7].first_word, found[1, 7].n_words, found[1, 7].similarity) == (50, 40, 1.0)
    assert decontamination.benchmark_passages(docs, items.limit(0)).count() == 0


def measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    repeated = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rule_measures_equal_brute_force(spark, small, odd):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text"))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    got = [(r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in quality_rules.judge_texts(docs).collect()]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(got, key=key) == sorted(((i, measures(t)) for i, t in texts), key=key)


def test_rules_keep_prose_and_reject_noise(documents):
    prose_text = "the cat and a dog went to the sea in the end and it was good for all of them to see that it is so " * 1
    long_text = " ".join(f"{prose_text}{i}" for i in range(4))
    got = {r.doc_id: r.kept for r in quality_rules.judge_texts(documents([
        (1, prose_text), (2, long_text.upper()), (3, " ".join(f"$$${w}%%%" for w in prose(1, 80).split())), (4, "same old words again " * 30), (5, "short"), (6, None)])).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_rules_reject_texts_without_common_words(documents):
    # Made-up words in the shape of prose: only the common words tell the two texts apart.
    rare = [f"{a}{b}{c}en" for a in ("bra", "sto", "gri", "plu") for b in ("ma", "li", "to", "ne", "du") for c in ("r", "s", "t", "k")]
    mixed = [*rare, *"the of the and the of to a in the and".split()]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge_texts(documents([(1, " ".join(rare)), (2, " ".join(mixed))])).collect()}
    assert got == {1: (False, False), 2: (False, True)}


def test_held_out_languages_and_quality(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    got = languages.identify_languages(docs, jobs.one_in(5)).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count() > 0
    scored = quality_model.score_quality(docs, labels, jobs.one_in(5)).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count() > 0


def test_models_on_odd_rows(spark, odd):
    held_out = F.col("doc_id") == 7
    found = [(r.doc_id, r.lang_pred) for r in languages.identify_languages(odd, held_out).collect()]
    assert len(found) == odd.count() and {i for i, lang in found if lang == "und"} == {1, 2, 3, 9}
    labels = spark.createDataFrame([(4, 1), (5, 1), (6, None)], "doc_id long, quality int")
    assert {r.score for r in quality_model.score_quality(odd, labels, held_out).collect()} == {1.0}
    assert languages.identify_languages(odd.limit(0), held_out).count() == quality_model.score_quality(odd.limit(0), labels, held_out).count() == 0


@pytest.fixture(scope="module")
def tagger():
    return main_text.BlockTagger.fit(sample_pages.sample_pages())


def test_main_text_of_unseen_pages(tagger):
    pages = sample_pages.sample_pages(100, seed=1234)
    assert sum("\n".join(tagger.main_blocks(html)) == text for html, text in pages) >= 95


def test_main_text_details(spark):
    # Invented page with an unclosed tag, a script that holds markup, character references and a reader comment.
    page = ('<html><head><title>no</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav><article><h1>A &amp; B</h1>'
            '<p>One\n  two <b>three.<p>Caf&eacute; &#x4E2D;.</article><div class="comments"><p>I like it.</p></div><footer>&copy; us</footer>')
    got = main_text.extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "", "<p")], "page_id long, url string, html string"))
    rows = {r.page_id: (r.text, r.n_chars) for r in got.collect()}
    assert rows[1] == ("A & B\nOne two three.\nCafé 中.", 28) and rows[2] == ("", 0) and len(rows) == 3


def test_addresses(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.org/es/1?x", None), (2, "https://b.org/x#y", ""), (3, "http://blog.bad.net/z", None), (4, "http://bad.net/q/1", None),
        (5, None, None), (6, "nothing", None), (7, "http://far.info/", None), (8, "http://bad.net/z/2", '<a href="http://far.info/x">x</a>')], "page_id long, url string, html string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("bad.net", "/q", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[2] == ("b.org", "/x", "org/", "allow")
    assert got[4] == ("bad.net", "/q/1", "bad.net/q", "block") and got[3] == ("blog.bad.net", "/z", None, "block")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7] == ("far.info", "/", None, "allow")


def test_distrust_reaches_hosts_over_long_link_chains(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.info/", f'<a href="http://h{i + 1}.info/">x</a>') for i in range(13)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("h12.info", "/", "block")], "host string, path string, verdict string")
    assert {r.verdict for r in urls.judge_urls(pages, rules).collect()} == {"block"}


def test_language_counts_keep_rows_apart():
    texts = ["no", "the", "", None, "é", "other no", " ", "x"]
    alone = {(i, int(g), int(n)) for i, t in enumerate(texts) for _, g, n in zip(*languages.count_ngrams(pa.array([t], pa.string()), np.zeros(1, int)))}
    for order in (range(len(texts)), [5, 1, 3, 0, 7, 2, 6, 4]):
        together = languages.count_ngrams(pa.array([texts[i] for i in order], pa.string()), np.array(order))
        assert {tuple(map(int, x)) for x in zip(*together)} == alone


# Pages written by hand for the test: unclosed elements that HTML allows or browsers forgive.
ARTICLE = "<article><h1>Tides</h1><p>The sea rises twice a day along this coast, and falls as often.</p></article>"
FOUND = "Tides\nThe sea rises twice a day along this coast, and falls as often."


@pytest.mark.parametrize("page", [
    f"<html><head><title>x</title><meta charset=utf-8><body>{ARTICLE}</body></html>",
    f"<!doctype html><title>Sea</title><nav><ul><li><a href=/>Home</a><li><a href=/b>Boats</a></ul></nav>{ARTICLE}<footer>&copy; Harbour</footer>",
    f"<html><head><title>x</title></head><body><noscript>{ARTICLE}</body></html>",
    f"<html><body><form><select><option>a<option>b</form>{ARTICLE}</body></html>",
    f"<html><head><script>var a = '<p>no</p>';</script><style>p {{}}</style></head><body>{ARTICLE}</body></html>"])
def test_pages_with_unclosed_elements(page):
    assert "\n".join(main_text.sample_tagger().main_blocks(page)) == FOUND


def test_deeply_nested_pages_take_linear_time():
    def seconds(depth):
        start = time.process_time()
        main_text.Blocks("<div class='a b'>x" * depth)
        return time.process_time() - start

    seconds(100)
    assert seconds(20_000) < 12 * seconds(4_000) + 0.5
