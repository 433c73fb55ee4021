"""Spelling variants: words one edit apart, and the frequent word that a rare one probably stands for.

Letters are reduced to a few symbols. The reduced words one edit away from a word's own reduced form are generated and
joined with the reduced vocabulary; pairs that meet are verified on the words themselves.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.exchange import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form is at least this many times as frequent as its variant.
TIMES_AS_FREQUENT = 10

# Of the Latin-1 characters, A-Z become a-z, letters and everything from U+00C0 stay, all others become blanks.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Letters from the most to the least frequent in English; dealt out in this order, symbols are about equally frequent.
_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"

_ENTRIES_KEPT = 300_000
_BASE = 0x9E3779B97F4A7C15


def words_of(doc_id: int | None, text: str | None) -> Counter:
    """Counts of a document's words of ``LEAST_LENGTH`` letters or more.

    Every 31st word by the checksum of document and word lacks one letter, so that a corpus has a known share of
    variants. A missing ``doc_id`` counts as empty text.
    """
    runs = (text or "").encode("latin-1", "replace").translate(_LETTERS).split()
    prefix = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    out: Counter = Counter()
    for run, n in Counter(run for run in runs if len(run) >= LEAST_LENGTH).items():
        h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), prefix)
        if h % 31 == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1:]
            if len(run) < LEAST_LENGTH:
                continue
        out[run] += n
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` of all words with ``LEAST_COUNT`` occurrences; tasks add up their own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                               pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                counts.update(words_of(doc_id.as_py(), text.as_py()))
                if len(counts) > _ENTRIES_KEPT:
                    yield flush()
                    counts.clear()
        yield flush()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def symbols(n_symbols: int) -> np.ndarray:
    """The symbol, from 1, of each Latin-1 character."""
    table = np.arange(256) % n_symbols + 1
    for i, letter in enumerate(_BY_FREQUENCY):
        turn, place = divmod(i, n_symbols)
        table[ord(letter)] = (n_symbols - place if turn % 2 else place + 1)
    return table.astype(np.uint64)


def neighbour_keys(words: list[bytes], table: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of reduced words: each word's own, then those of its neighbours with the positions of the words they belong to.

    Neighbours lack one symbol or have one replaced by a smaller one. The other half of the one-edit
    neighbourhood, insertions and larger symbols, is what the partner generates. The hash is a polynomial in an odd
    base, so an edit changes it by a few operations, whatever the word's length.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    first = np.concatenate([[0], np.cumsum(lengths)])
    reduced = table[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(reduced)) - first[owner]
    powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(reduced * powers[place])])
    own = sums[first[1:]] - sums[first[:-1]]
    before, after = sums[:-1] - sums[first[owner]], sums[first[owner + 1]] - sums[1:]
    # Any symbol of a run of equal ones leaves the same word behind, so only its first is left out.
    new = np.ones(len(reduced), bool)
    new[1:] = (reduced[1:] != reduced[:-1]) | (place[1:] == 0)
    keys, owners = [(before + after * inverse)[new]], [owner[new]]
    for less in range(1, n_symbols):
        can = reduced > less
        keys.append(own[owner[can]] - np.uint64(less) * powers[place[can]])
        owners.append(owner[can])
    return own, np.concatenate(keys), np.concatenate(owners)


def near_words(vocabulary: DataFrame, n_words: int) -> DataFrame:
    """All pairs ``(word, near)`` exactly one inserted, deleted or replaced character apart, in both directions.

    The number of symbols grows slowly with the vocabulary, which keeps the number of words with one reduced form low.
    """
    n_symbols = max(4, math.ceil(n_words ** (1 / 9)))

    def generate(with_neighbours: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = symbols(n_symbols)
            for batch in batches:
                names = batch.column("word")
                for at in range(0, len(names), 5000):
                    part = names.slice(at, 5000)
                    own, keys, owners = neighbour_keys([w.encode("latin-1") for w in part.to_pylist()], table, n_symbols)
                    if not with_neighbours:
                        yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), part], ["key", "near"])
                        continue
                    keys = np.concatenate([own, keys]).view(np.int64)
                    owners = np.concatenate([np.arange(len(own)), owners])
                    for cut in range(0, len(keys), 100_000):
                        piece = slice(cut, cut + 100_000)
                        yield pa.RecordBatch.from_arrays([pa.array(keys[piece]), part.take(pa.array(owners[piece])),
                                                          pa.array(np.arange(len(keys))[piece] < len(own))], ["key", "word", "own"])
        return run

    words = vocabulary.select("word")
    seeking = words.mapInArrow(generate(True), "key long, word string, own boolean")
    reduced = words.mapInArrow(generate(False), "key long, near string")
    once = ~F.col("own") | (F.col("word") < F.col("near"))
    pairs = seeking.join(reduced, "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))


def group_variants(docs: DataFrame) -> DataFrame:
    """The vocabulary of ``docs`` (``doc_id``, ``text``) with each word's form and root: ``(word, form, root, n, n_near, form_n)``.

    A word's form is its most frequent near word, ties going to the first by code points, if that is ten times as
    frequent; else null. The root follows forms to the last. Null and empty texts have no words, repeated rows count
    each time, and a word may be of any length.
    """
    vocabulary = stored(count_words(docs), "vocabulary")
    n_words, most = vocabulary.agg(F.count(F.lit(1)), F.max("n")).first()
    near = near_words(vocabulary, n_words).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= TIMES_AS_FREQUENT * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n")), "forms")
    # Every step multiplies the count by ten, so chains are short; each round doubles the way covered.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = int(math.log(max(most or 1, 1), TIMES_AS_FREQUENT)) + 1
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
