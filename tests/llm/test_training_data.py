import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
from llm.conftest import prose, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from galley.llm import language_model, packing


def test_pieces_round_trip_and_fill_sequences(odd, documents):
    docs = odd.union(documents([(20 + i, prose(i, 40 * i)) for i in range(30)] + [(99, "a <|endoftext|> b's 12\n\n x"), (98, f"a{' ' * 1_000_100}b")]))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, with_ids=True).collect()
    by_doc = collections.defaultdict(list)
    for p in pieces:
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
        by_doc[p.doc_id].append(p)
    for row in docs.dropDuplicates(["doc_id"]).collect():
        own = sorted({(p.piece, p.start, tuple(p.ids)) for p in by_doc[row.doc_id]})
        assert [i for _, _, ids in own for i in ids] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 2048
    assert packing.pack_documents(odd.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packing_is_near_the_lower_bound(seed):
    rng = random.Random(seed)
    counts = collections.Counter(rng.randint(1, 100) for _ in range(2000))
    packed = packing.Packing(counts, 100)
    filled = collections.Counter()
    for length, _, n, first, each, _ in packed.slots:
        for i in range(n):
            filled[first + i // each] += length
    total = sum(k * n for k, n in counts.items())
    assert sum(filled.values()) == total and max(filled.values()) <= 100 and len(filled) == packed.sequences <= 1.02 * total / 100 + 1


def test_base_scores_equal_brute_force(odd, documents):
    docs = odd.union(documents([(20 + i, prose(i % 7, 50)) for i in range(20)]))
    held_out = F.col("doc_id") % 5 == 0
    counts = collections.Counter(t for r in docs.collect() if r.doc_id is not None and r.doc_id % 5 for t in [*words(r.text), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = collections.defaultdict(set)
    for r in docs.collect():
        texts[r.doc_id].add(tuple([*words(r.text), None]))
    got = language_model.score_texts(docs, held_out).collect()
    assert len(got) == docs.count()
    for r in got:
        (tokens,) = texts[r.doc_id]
        want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(want) and r.score < 0
    assert language_model.score_texts(odd.limit(0), held_out).count() == 0


def test_filter_returns_counts_on_a_log_scale():
    grams, counts = np.arange(5000, dtype=np.int64), np.random.default_rng(1).integers(1, 100_000, 5000)
    model = language_model.CountFilter([language_model.CountFilter.shard(grams, counts, 1 << 20)])
    ratio = model.counts(grams) / counts
    assert ratio.min() > 0.7 and np.median(ratio) < 1.6 and (model.counts(grams + 10**6) > 0).mean() < 0.05


def test_spelling_tells_words_from_noise(documents):
    docs = documents([(i, prose(i, 300)) for i in range(30)] + [(100, prose(100, 300)), (101, prose(100, 300).translate(str.maketrans("abcdefghij", "qxzkvwyjqx")))])
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") >= 100).where("held_out").collect()}
    assert scores[100] > scores[101] * 0.7


def test_scores_depend_on_word_order(documents):
    text = prose(50, 200)
    shuffled = text.split()
    random.Random(1).shuffle(shuffled)
    docs = documents([(i, text) for i in range(5)] + [(100, text), (101, " ".join(shuffled))])
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") >= 100).where("held_out").collect()}
    assert scores[100] > scores[101] + 10


def test_pipeline_runs_whole(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.pack(spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()
