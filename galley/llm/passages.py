"""Passages that documents repeat from one another, found through compact windows.

For one hash function, all subsequences of a text that share their smallest shingle hash form one compact
window: the span over which that shingle stays the smallest. Few windows are wide enough for a passage of the
wanted length, and any passage that two documents share lies in a window of the same hash in both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm import exchange, words
from galley.llm.exchange import stored

MIN_WORDS = 50
#: Hash functions, and in how many of them two documents must share a window to be compared.
HASHES, ENOUGH = 4, 2
SIMILARITY = 0.8
#: Shingles in a row that edits leave alone in two similar passages of ``MIN_WORDS``, and shingles in a key for such a run.
RUN, RUN_KEY = 20, 15
SPANS = "doc_id long, first_word long, n_words long, of_doc_id long, of_first_word long, similarity double"
_PLACE = np.uint64(24)


def compact_windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the smallest values of all windows at least ``width`` wide, with each window's ends.

    ``values`` holds several rows, row ``i`` at ``first[i]:first[i + 1]``; no window crosses rows. A value that
    is smallest somewhere over ``width`` places is a node of the row's Cartesian tree, and so are its ancestors,
    which bound its window. The tree is therefore built over those few values only, with a stack.
    """
    n = len(values)
    begins = [np.arange(a, b - width + 1) for a, b in zip(first[:-1], first[1:]) if b - a >= width]
    if not begins:
        return (np.empty(0, np.int64),) * 3
    ranked = (values >> _PLACE << _PLACE) | np.arange(n, dtype=np.uint64)
    least, size = ranked, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    begins = np.concatenate(begins)
    least = np.minimum(least[begins], least[begins + width - size])
    mask = np.uint64((1 << int(_PLACE)) - 1)
    at = (least & mask).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    at = at[new]
    row = np.searchsorted(first, at, "right") - 1
    low, high = first[row].copy(), first[row + 1] - 1
    stack: list[int] = []
    ranks, places, rows, lows, highs = ranked[at].tolist(), at.tolist(), row.tolist(), low.tolist(), high.tolist()
    for i, rank in enumerate(ranks):
        if stack and rows[stack[-1]] != rows[i]:
            stack.clear()
        while stack and ranks[stack[-1]] > rank:
            highs[stack.pop()] = places[i] - 1
        if stack:
            lows[i] = places[stack[-1]] + 1
        stack.append(i)
    return at, np.array(lows), np.array(highs)


def _windows(width: int):
    def run(batches):
        for batch in batches:
            for rows in words.row_pieces(batch, "text"):
                values, first = words.hash_shingles(words.hash_words(rows.column("text")))
                keys, places, lows, highs = [], [], [], []
                for k in range(HASHES):
                    hashed = words.mix(values + np.uint64((k + 1) << words.SHINGLE_BITS))
                    at, low, high = compact_windows(hashed, first, width)
                    keys.append((hashed[at] >> np.uint64(66 - words.SHINGLE_BITS) << np.uint64(2)) | np.uint64(k))
                    places.append(at), lows.append(low), highs.append(high)
                places = np.concatenate(places)
                order = np.argsort(places, kind="stable")
                places = places[order]
                row = np.searchsorted(first, places, "right") - 1
                cuts = np.searchsorted(places, first)
                columns = [np.concatenate(keys)[order].astype(np.int64)] + [
                    (x - first[row]).astype(np.int32) for x in (places, np.concatenate(lows)[order], np.concatenate(highs)[order])]
                batch_out = pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64())] + [exchange.lists(c, cuts) for c in columns],
                    ["owner", "keys", "place", "low", "high"])
                yield batch_out.filter(pa.array(np.diff(cuts) > 0))
    return run


def shared_runs(values: np.ndarray, other: np.ndarray, low: int, high: int, width: int, similarity: float):
    """Passages in ``values[low:high + 1]`` that ``other`` holds too: start, end, start in other, similarity.

    Runs of shingles found in ``other`` join up while the passage as a whole stays similar enough. If such a
    passage fails the exact comparison, its runs are tried one by one.
    """
    order = np.argsort(other, kind="stable")
    part = values[low:high + 1]
    place = np.minimum(np.searchsorted(other[order], part), len(other) - 1)
    found = other[order][place] == part
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))

    def passage(begin: int, end: int):
        if end - begin < width:
            return []
        inside = begin + np.flatnonzero(found[begin:end])
        there, here = order[place[inside]], words.distinct(part[begin:end])
        shift = int(np.median(there - inside))
        best = (0.0, 0)
        # Words that repeat within a text confuse the shift, stray matches the outer bounds; one of both holds.
        for start, stop in ((max(0, begin + shift), max(0, end + shift)), (int(there.min()), int(there.max()) + 1)):
            held = words.distinct(other[start:stop])
            both = int(np.isin(here, held).sum())
            best = max(best, (both / (len(here) + len(held) - both), start))
        return [(low + begin, low + end, best[1], best[0])] if best[0] >= similarity else []

    share, chains, hits = 2 * similarity / (1 + similarity), [], 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        hits += b - a
        if chains and hits >= share * (b - chains[-1][0][0]):
            chains[-1].append((a, b))
        else:
            chains.append([(a, b)])
            hits = b - a
    return [p for chain in chains for p in passage(chain[0][0], chain[-1][1]) or [q for run in chain for q in passage(*run)]]


def _verified(width: int, similarity: float):
    def run(batches):
        for batch in batches:
            for rows in words.row_pieces(batch, "text"):
                other_ids = rows.column("of_doc_id").to_numpy()
                distinct, place, which = np.unique(other_ids, return_index=True, return_inverse=True)
                values, first = words.hash_shingles(words.hash_words(rows.column("text")))
                others, start = words.hash_shingles(words.hash_words(rows.column("other_text").take(pa.array(place))))
                out = []
                for i, (doc, of) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("doc_id", "of_doc_id")))):
                    own = values[first[i]:first[i + 1]]
                    for a, b, there, alike in shared_runs(own, others[start[which[i]]:start[which[i] + 1]], 0, len(own) - 1, width, similarity):
                        out.append((doc, a, b - a + words.SHINGLE_WORDS - 1, of, there, alike))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [f.split()[0] for f in SPANS.split(", ")])
    return run


def grams(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` shingles within rows, and the places where they start."""
    n = len(values)
    at = np.flatnonzero(np.repeat(first[1:], np.diff(first)) - np.arange(n) >= size)
    powers, inverse = words.powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.mix(values) * powers[:n], out=sums[1:])
    return words.mix((sums[at + size] - sums[at]) * inverse[at]), at


def _open_parts(width: int):
    """Cut each text to the parts around its open windows, with keys for what other documents may hold of them.

    A passage of ``width`` shingles that two documents share word for word lies in one window of every hash, and
    its own hash is a key. If it was edited but is still similar enough, it lies in windows of ``ENOUGH`` hashes, and
    a run of ``RUN`` shingles is left as it was. That run holds one of the shorter keys, which are chosen by their
    hashes alone.
    """
    def run(batches):
        for batch in batches:
            for rows in words.row_pieces(batch, "text"):
                found = words.hash_words(rows.column("text"))
                values, first = words.hash_shingles(found)
                keys, cuts = exchange.flat(rows.column("keys"))
                place, low, high = (exchange.flat(rows.column(c))[0].astype(np.int64) for c in ("place", "low", "high"))
                shift = np.repeat(first[:-1], np.diff(cuts))
                begin, end = np.maximum(low, place - width + 1) + shift, np.minimum(high - width + 1, place) + shift + 1
                hashes = np.zeros(len(values) + 1, np.int8)
                for k in range(HASHES):
                    own, steps = keys % HASHES == k, np.zeros(len(values) + 1, np.int64)
                    np.add.at(steps, begin[own], 1)
                    np.add.at(steps, end[own], -1)
                    hashes += np.cumsum(steps) > 0
                steps = np.zeros(len(values) + 1, np.int64)
                starts = np.flatnonzero(hashes >= ENOUGH)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + width, -1)
                # Parts of neighbouring texts may touch, so every text's first shingle begins a new one.
                inside = np.cumsum(steps) > 0
                opens, closes = inside.copy(), inside.copy()
                opens[1:] &= ~inside[:-1] | np.isin(np.arange(1, len(inside)), first)
                closes[:-1] &= ~inside[1:] | np.isin(np.arange(1, len(inside)), first)
                opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
                if not len(opens):
                    continue
                whole, at = grams(values, first, width)
                whole, at = whole[hashes[at] == HASHES], at[hashes[at] == HASHES]
                short, begins = grams(values, first, RUN_KEY)
                ranked = np.full(len(values), np.iinfo(np.uint64).max, np.uint64)
                ranked[begins] = short
                chosen = compact_windows(ranked, first, RUN - RUN_KEY + 1)[0]
                chosen = chosen[np.isin(chosen, begins, assume_unique=True) & inside[chosen]]
                at, order = np.concatenate([at, chosen]), np.argsort(np.concatenate([at, chosen]), kind="stable")
                both = np.concatenate([whole, ranked[chosen]])[order].astype(np.int64)
                row = np.searchsorted(first, opens, "right") - 1
                word = found.first[row] + opens - first[row]
                last = word + closes - opens + words.SHINGLE_WORDS - 1
                data = found.data.tobytes()
                texts = [data[a:b].decode() for a, b in zip(found.starts[word].tolist(), found.ends[last].tolist())]
                limits = np.searchsorted(at[order], np.append(opens, len(values)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(opens - first[row]), pa.array(texts, pa.string()),
                     exchange.lists(both, limits)], ["doc", "start", "text", "keys"])
    return run


def _open_windows(windows: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """Windows that hold a passage outside their document's known ones, if several documents have them."""
    spans = spans.select(F.col("doc_id").alias("of"), "first_word", (F.col("first_word") + F.col("n_words") - words.SHINGLE_WORDS).alias("end"))
    left = windows.join(spans, (F.col("doc_id") == F.col("of")) & (F.greatest("low", F.col("place") - width + 1) >= F.col("first_word"))
                        & (F.least("high", F.col("place") + width - 1) <= F.col("end")), "left_anti")
    several = left.groupBy("keys").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("keys")
    return left.join(several, "keys", "left_semi")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``min_words`` or more that an earlier document (a smaller ``doc_id``) holds nearly alike.

    Takes ``doc_id`` and ``text``; rows without a ``doc_id`` and other columns are ignored. Null, empty and
    short texts have no passages. Returns one row per passage and earlier document: ``doc_id``, ``first_word``
    and ``n_words`` (counted in words from 0), ``of_doc_id``, ``of_first_word`` and ``similarity``.

    All documents that share a window are compared with the first of them, so copies need no pairs. That one may
    hold just a part of what the others share, or a variant of it. What it leaves open is cut out of the texts and
    compared once more, with the first document that holds the same whole passage or the same long run of words.
    """
    width = min_words - words.SHINGLE_WORDS + 1
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    windows = docs.mapInArrow(_windows(width), "owner long, keys array<long>, place array<int>, low array<int>, high array<int>")
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0]
    shared = stored(exchange.keep_shared(windows, "owner", n_bytes, words.SHINGLE_BITS), "shared-windows")
    flat = shared.select(F.col("owner").alias("doc_id"), F.inline(F.arrays_zip("keys", "place", "low", "high")))
    earliest = flat.groupBy("keys").agg(F.min(F.struct("doc_id", "place", "low", "high")).alias("e"))
    shift = F.col("place") - F.col("e.place")
    pairs = stored(flat.join(earliest, "keys").where("doc_id <> e.doc_id")
                   .where(F.least("high", F.col("e.high") + shift) - F.greatest("low", F.col("e.low") + shift) + 1 >= width)
                   .groupBy("doc_id", F.col("e.doc_id").alias("of_doc_id")).agg(F.collect_set(F.col("keys") % HASHES).alias("hashes"))
                   .where(F.size("hashes") >= ENOUGH).drop("hashes"), "pairs")

    def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return stored(exchange.with_texts(pairs, texts, "doc_id", "of_doc_id").mapInArrow(_verified(width, similarity), SPANS), "passages")

    spans = compared(pairs, docs)
    left = (_open_windows(flat, spans, width).groupBy("doc_id").agg(F.collect_list(F.struct("keys", "place", "low", "high")).alias("w"))
            .select("doc_id", *(F.col(f"w.{c}").alias(c) for c in ("keys", "place", "low", "high"))))
    parts = stored(left.join(docs.hint("merge"), "doc_id").mapInArrow(_open_parts(width), "doc long, start long, text string, keys array<long>")
                   .withColumn("doc_id", F.monotonically_increasing_id()), "open-parts")
    holders = parts.select(F.struct("doc", "doc_id").alias("part"), F.explode("keys").alias("key"))
    again = (holders.join(holders.groupBy("key").agg(F.min("part").alias("first")), "key").where("part.doc > first.doc")
             .select(F.col("part.doc").alias("doc"), F.col("first.doc").alias("of"), F.col("part.doc_id").alias("doc_id"), F.col("first.doc_id").alias("of_doc_id"))
             .distinct().join(pairs.toDF("doc", "of"), ["doc", "of"], "left_anti").select("doc_id", "of_doc_id"))
    more = compared(again, parts)
    for column, word in (("doc_id", "first_word"), ("of_doc_id", "of_first_word")):
        where = parts.select(F.col("doc_id").alias(column), "doc", "start")
        more = more.join(where, column).withColumn(column, F.col("doc")).withColumn(word, F.col(word) + F.col("start")).drop("doc", "start")
    return spans.unionByName(more)


def _without_spans(name: str):
    def run(batches):
        for batch in batches:
            text = batch.schema.get_field_index("text")
            for rows in words.row_pieces(batch, "text"):
                found = words.hash_words(rows.column("text"))
                out = []
                for i, (old, spans) in enumerate(zip(rows.column("text").to_pylist(), rows.column(name).to_pylist())):
                    if spans:
                        data, at, kept = old.encode(), 0, []
                        starts, ends = (x[found.first[i]:found.first[i + 1]] - found.offsets[i] for x in (found.starts, found.ends))
                        for span in sorted(spans, key=lambda s: s["first_word"]):
                            kept.append(data[at:max(at, starts[span["first_word"]])])
                            at = max(at, ends[span["first_word"] + span["n_words"] - 1])
                        old = b"".join([*kept, data[at:]]).decode().strip()
                    out.append(old)
                yield rows.set_column(text, "text", pa.array(out, rows.schema.field(text).type)).drop_columns([name])
    return run


def cut_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents without the given passages of their texts; all columns stay, ``n_chars`` is counted anew.

    Rows whose ``doc_id`` is null or has no span keep their text as it is.
    """
    name = "spans" + "_" * max(map(len, docs.columns))  # longer than any column, so it can't clash
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias(name))
    cut = docs.join(by_doc, "doc_id", "left").select(*docs.columns, name).mapInArrow(_without_spans(name), docs.schema)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut
