"""Score texts with a language model whose n-gram counts sit in a log-frequency Bloom filter.

A word's probability follows from the two words before it, smoothed with that after one word and that of the word
alone. The last is mixed with a spelling model over byte n-grams, which also covers words never seen. The filter
holds the n-grams' counts on a logarithmic scale: an n-gram is entered once for each step its count reaches, and
probing step after step gives the count back.

N-grams are counted in shards, whose number follows the size of the corpus. So a shard never holds many of them,
and 32 bits are enough to tell its n-grams apart.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm import exchange, words
from galley.llm.exchange import stored

#: Longest n-gram in bytes; each level of the filter stands for STEP times the count of the one before.
ORDER, STEP = 4, 2.0
#: Weight of a word's own share, and of the longer n-gram at each back-off.
WORD_WEIGHT, LONGER_WEIGHT = 0.8, 0.85
#: Longest n-gram in words, and how many occurrences of its context the shorter n-gram's probability weighs.
WORD_ORDER, PRIOR = 3, 20.0
#: Additive smoothing of the plain word score that comes with the model's.
SMOOTHING = 0.1
PROBES, BITS_PER_ENTRY, LEVELS_TOGETHER = 3, 8, 3
#: The filter is broadcast, so its size is bounded: with more entries than fit, wrong hits get likelier, but no
#: n-gram is left out. Up to that many bits, about 1 in 30 probes for an absent entry hits.
MAX_FILTER_BITS = 1 << 30
#: Text for each shard of the filter; there is a power of two of them.
SHARD_BYTES = 4 << 20
KEY_BITS = 32
#: Text whose n-grams are added up before they are shuffled.
PIECE_BYTES = 24 << 20
HASH_BITS = 63
FILTER = "shard int, bits binary, tokens long, documents long"
GRAMS = "shard int, grams array<int>, counts array<int>, tokens long, documents long"
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, new_words long")


def distinct_words(found: words.Words, weights: np.ndarray):
    """Distinct word hashes, their summed weights, where each first stands, and each word's number among them."""
    keys = (found.hashes >> np.uint64(1)).astype(np.int64)
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    begin, number = np.flatnonzero(new), np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    sums = np.add.reduceat(weights[order], begin) if len(begin) else weights[:0]
    return keys[order][begin], sums, order[begin], number


def spell(found: words.Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER-byte n-grams of the given words and a closing blank, and each word's first position among them.

    Blanks come before the word as well, so that its first bytes have a context. A-Z count as a-z.
    """
    sizes = found.ends[which] - found.starts[which] + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    source = np.repeat(found.starts[which], sizes) + place
    letters = np.full(first[-1] + ORDER, 32, np.uint8)
    inside = place < np.repeat(sizes, sizes) - 1
    letters[ORDER:][inside] = found.data[source[inside]]
    letters += np.where((letters >= 65) & (letters <= 90), 32, 0).astype(np.uint8)
    grams = np.zeros(first[-1], np.int64)
    for back in range(ORDER - 1, -1, -1):
        part = letters[ORDER - back:len(letters) - back].astype(np.int64)
        grams = grams << 8 | np.where(place >= back, part, 32)
    return grams, first


def _key(grams: np.ndarray) -> np.ndarray:
    """Evenly spread keys below 2 ** 62."""
    return (words.mix(grams) >> np.uint64(2)).astype(np.int64)


def count_shards(n_bytes: int) -> int:
    return 1 << (n_bytes // SHARD_BYTES).bit_length()


def within(keys: np.ndarray, shards: int) -> np.ndarray:
    """The part of the keys that counts: the shard's number, then KEY_BITS bits for the n-gram."""
    return keys & (shards << KEY_BITS) - 1


def shorter(grams: np.ndarray, length: int) -> np.ndarray:
    """Keys of the last ``length`` bytes of ORDER-byte n-grams."""
    return _key((grams & ((1 << 8 * length) - 1)) | (length << 8 * ORDER))


def contexts(grams: np.ndarray, length: int) -> np.ndarray:
    """Keys of the ``length`` bytes before the last one, apart from those of n-grams."""
    return _key((grams >> 8 & ((1 << 8 * length) - 1)) | (length + ORDER + 1 << 8 * ORDER))


def _entries(grams: np.ndarray) -> np.ndarray:
    return np.concatenate([shorter(grams, k) for k in range(1, ORDER + 1)] + [contexts(grams, k) for k in range(ORDER)])


def word_grams(found: words.Words) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams of one to WORD_ORDER words that end at each token, and the rows' first positions.

    Each row's words are followed by an end and preceded by blanks, so that its first words have a context.
    """
    first = found.first + np.arange(len(found.first))
    tokens, word = np.zeros(first[-1], np.uint64), np.ones(first[-1], bool)
    word[first[1:] - 1] = False
    tokens[word] = found.hashes
    place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    out, key = [], np.zeros(first[-1], np.uint64)
    for back in range(WORD_ORDER):
        before = np.where(place >= back, np.roll(tokens, back), np.uint64(1))
        key = words.mix(key + words.mix(before + np.uint64(back + 1)))
        out.append((key >> np.uint64(2)).astype(np.int64))
    return out, first


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[begin], np.add.reduceat(counts[order], begin) if len(begin) else counts[:0]


def _once_each(function, keys: np.ndarray) -> np.ndarray:
    """``function(keys)``, worked out once for each distinct key, in ascending order, so that shards are read in turn."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    out = np.empty(len(keys))
    out[order] = function(ordered[new])[np.cumsum(new) - 1]
    return out


def _counted(shards: int):
    """Training counts of the n-grams of each piece of the corpus, by shard of the filter."""
    def run(batches):
        for batch in batches:
            for rows in words.row_pieces(batch, "text", PIECE_BYTES):
                found = words.hash_words(rows.column("text"))
                _, counts, which, _ = distinct_words(found, np.ones(len(found.hashes), np.int64))
                grams, first = spell(found, which)
                grams, counts = _sums(grams, np.repeat(counts, np.diff(first)))
                by_word = np.sort(within(np.concatenate(word_grams(found)[0]), shards))
                begin = np.flatnonzero(np.concatenate([by_word[:1] == by_word[:1], by_word[1:] != by_word[:-1]]))
                totals = len(found.hashes) + len(rows), len(rows)
                for (keys, n), seen in (((by_word[begin], np.diff(np.append(begin, len(by_word)))), totals),
                                        (_sums(within(_entries(grams), shards), np.tile(counts, 2 * ORDER)), (0, 0))):
                    cuts = np.searchsorted(keys, np.arange(shards + 1) << KEY_BITS)
                    sent = np.flatnonzero((np.diff(cuts) > 0) | (np.arange(shards) == 0))  # the first one brings the totals
                    cuts = np.append(cuts[sent], len(keys))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(sent.astype(np.int32)), exchange.lists(keys.astype(np.uint32).view(np.int32), cuts),
                         exchange.lists(n.astype(np.int32), cuts), *(pa.array((sent == 0) * x) for x in seen)],
                        [f.split()[0] for f in GRAMS.split(", ")])
    return run


def levels(counts: np.ndarray) -> np.ndarray:
    """Steps on the logarithmic scale that a count reaches: 1 for 1, 2 from STEP, 3 from STEP squared, and so on."""
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


class CountFilter:
    """A Bloom filter of (n-gram, level) entries in shards of equal size.

    The bits of three successive levels of an n-gram lie in one 64-bit word, so most counts take a single look.
    """

    def __init__(self, shards: list[np.ndarray]):
        self.words = np.concatenate(shards).view(np.uint64)
        self.shards, self.size = len(shards), len(shards[0]) // 8

    @staticmethod
    def places(keys: np.ndarray, group: int, n_words: int) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """An n-gram's word for a group of LEVELS_TOGETHER levels, and the PROBES bits of each of them."""
        mixed = words.mix(keys.astype(np.uint64) ^ np.uint64(group << 58))
        bits = words.mix(mixed)
        return ((mixed & np.uint64(n_words - 1)).astype(np.int64),
                [[bits >> np.uint64(6 * (PROBES * level + i)) & np.uint64(63) for i in range(PROBES)] for level in range(LEVELS_TOGETHER)])

    @classmethod
    def shard(cls, keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        bits, reached = np.zeros(size, bool), levels(counts)
        for group in range(-(-int(reached.max(initial=0)) // LEVELS_TOGETHER)):
            some = reached > group * LEVELS_TOGETHER
            keys, reached = keys[some], reached[some]
            place, each = cls.places(keys, group, size // 64)
            for level, probes in enumerate(each, group * LEVELS_TOGETHER + 1):
                for bit in probes:
                    bits[(place * 64 + bit.astype(np.int64))[reached >= level]] = True
        return np.packbits(bits, bitorder="little")

    @staticmethod
    def folded(bits: np.ndarray, size: int) -> np.ndarray:
        """A shard cut to ``size`` bits: entries keep the lower part of their places."""
        return np.bitwise_or.reduce(bits.reshape(-1, size // 8), axis=0)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate counts: probe level after level until one is absent; the middle of the last step counts."""
        level, left, one = np.zeros(len(keys), np.int64), np.arange(len(keys)), np.uint64(1)
        keys = within(keys, self.shards)
        shard, keys = keys >> KEY_BITS, within(keys, 1)
        for group in range(HASH_BITS // LEVELS_TOGETHER):
            if not len(left):
                break
            place, each = self.places(keys[left], group, self.size)
            word, held = self.words[place + shard[left] * self.size], np.ones(len(left), bool)
            for probes in each:
                mask = reduce(np.bitwise_or, (one << bit for bit in probes))
                held &= word & mask == mask
                level[left] += held
            left = left[held]
        return np.where(level > 0, STEP ** (level - 1) * (1 + np.where(level > 1, (STEP - 1) / 2, 0)), 0)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the last byte's probability after the bytes before it, longer contexts mixed with shorter."""
        p = np.full(len(grams), 1 / 256)
        for length in range(1, ORDER + 1):
            near, before = self.counts(shorter(grams, length)), self.counts(contexts(grams, length - 1))
            share = np.minimum(near / np.maximum(before, 1), 1)
            p = np.where(before > 0, LONGER_WEIGHT * share + (1 - LONGER_WEIGHT) * p, p)
        return np.log10(p)


def _merged(shards: int):
    """A shard of the filter, sized by its own entries."""
    def run(table: pa.Table) -> pa.Table:
        keys, counts = _sums(exchange.flat(table.column("grams"))[0].view(np.uint32), exchange.flat(table.column("counts"))[0].astype(np.int64))
        size = min(1 << int(max(levels(counts).sum() * BITS_PER_ENTRY, 64)).bit_length(), max(MAX_FILTER_BITS // shards, 64))
        total = lambda c: pa.array([sum(table.column(c).to_pylist())], pa.int64())
        return pa.table({"shard": table.column("shard")[:1], "bits": pa.array([CountFilter.shard(keys, counts, size).tobytes()], pa.binary()),
                         "tokens": total("tokens"), "documents": total("documents")})
    return run


def _ask(table: pa.Table):
    found = words.hash_words(table.column("text"))
    train = np.repeat(~table.column("held_out").to_numpy(), np.diff(found.first)).astype(np.int64)
    return distinct_words(found, train)[:2]


def _score(model, tokens: int, documents: int):
    def run(table: pa.Table, answers: np.ndarray) -> pa.Table:
        found = words.hash_words(table.column("text"))
        _, _, which, number = distinct_words(found, np.ones(len(found.hashes), np.int64))
        counts = answers >> 1
        grams, first = spell(found, which)
        spelled = _once_each(model.value.log_probability, grams)
        spelled = np.add.reduceat(spelled, first[:-1]) if len(which) else spelled
        end = documents / max(tokens, 1)
        grams, begin = word_grams(found)
        grams = [within(g, model.value.shards) for g in grams]
        held = np.split(_once_each(model.value.counts, np.concatenate(grams)), WORD_ORDER)
        word = np.ones(begin[-1], bool)
        word[begin[1:] - 1] = False
        p = np.full(begin[-1], max(end, 1e-12))
        p[word] = WORD_WEIGHT * held[0][word] / max(tokens, 1) + (1 - WORD_WEIGHT) * (1 - end) * np.maximum(10.0 ** spelled, 1e-300)[number]
        for near, context in zip(held[1:], held):
            before = np.roll(context, 1)
            before[begin[:-1]] = documents
            p = (np.minimum(near, before) + PRIOR * p) / (before + PRIOR)
        score = np.add.reduceat(np.log10(p), begin[:-1]) if len(table) else p
        per_doc = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[number])])[found.first])
        new = np.zeros(len(table), np.int64)
        new[:1] = np.sum((answers & 1 == 1) & (counts > 0))
        return pa.table({
            "doc_id": table.column("doc_id").cast(pa.int64()), "held_out": table.column("held_out"), "n_tokens": pa.array(np.diff(found.first) + 1),
            "n_known": pa.array(per_doc((counts > 0).astype(np.int64)) + (documents > 0)),
            "log_counts": pa.array(per_doc(np.log10(counts + SMOOTHING)) + np.log10(documents + SMOOTHING)),
            "score": pa.array(score), "new_words": pa.array(new)})
    return run


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Train on the documents where the condition ``held_out`` is false, and score all of them.

    Takes ``doc_id`` and ``text``; null texts count as empty, rows without a ``doc_id`` are scored but not
    learned from, other columns are ignored. Returns one row per row: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word counts) and ``score`` (log10 probability under the model). Without training
    texts every word is unknown.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = count_shards(n_bytes)
    merged = stored(docs.where("NOT held_out").mapInArrow(_counted(shards), GRAMS).groupBy("shard").applyInArrow(_merged(shards), FILTER), "n-grams")
    total = merged.select(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "documents")),
                          F.coalesce(F.min(F.octet_length("bits")), F.lit(8)).alias("bytes")).first()
    bits = [np.zeros(total["bytes"], np.uint8)] * shards
    for row in merged.select("shard", "bits").toLocalIterator():
        bits[row["shard"]] = CountFilter.folded(np.frombuffer(row["bits"], np.uint8), 8 * total["bytes"])
    model = spark.sparkContext.broadcast(CountFilter(bits))

    scored = stored(exchange.consult(docs, "doc_id", n_bytes, _ask, "sum", _score(model, total["tokens"], total["documents"]), SCORED, HASH_BITS), "scores")
    new = scored.agg(F.sum("new_words")).first()[0] or 0
    seen = new + (total["documents"] > 0)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total["tokens"]).cast("long").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(total["tokens"] + SMOOTHING * (seen + 1)))).alias("base_score"), "score")
