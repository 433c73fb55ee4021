"""Find benchmark items inside documents: SimHash over item-sized windows, then exact similarity."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from galley.llm import words

SIMILARITY = 0.8
#: Fingerprints of 64 bits in eight blocks. Within RADIUS bits, some block differs in one bit at most, so items
#: filed under each block's value and its eight neighbours can't be missed.
BLOCKS, RADIUS = 8, 15
#: Benchmark items sent to the workers at once; larger benchmarks take several passes over the documents.
ITEMS_PER_PASS = 50_000
WINDOWS = 1 << 14
FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def simhash(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit fingerprints of the ``size``-word windows at ``starts``: per bit, the majority of the words' hashes."""
    low = int(starts.min())
    bits = np.unpackbits(hashes[low:int(starts.max()) + size].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:], dtype=np.int32)
    more = 2 * (sums[starts - low + size] - sums[starts - low]) > size
    return np.packbits(more, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Benchmark items by shingle, and by size and fingerprint block."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = words.hash_words(pa.array(texts, pa.string()))
        values, first = words.hash_shingles(found)
        self.ids, self.sizes = ids, np.diff(found.first)
        self.shingles = [values[a:b] for a, b in zip(first[:-1], first[1:])]
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(ids)), np.diff(first))[order]
        self.prints = np.array([simhash(found.hashes[a:b], np.zeros(1, np.int64), b - a)[0] if b > a else 0
                                for a, b in zip(found.first[:-1], found.first[1:])], np.uint64)
        self.blocks: dict[tuple[int, int, int], list[int]] = {}
        for item, size in enumerate(self.sizes.tolist()):
            for block, value in enumerate(self.prints[item:item + 1].view(np.uint8).tolist()):
                for near in (value, *(value ^ (1 << bit) for bit in range(8))):
                    self.blocks.setdefault((size, block, near), []).append(item)

    def near(self, prints: np.ndarray, size: int):
        """Pairs of window and item of that size whose fingerprints differ in at most RADIUS bits."""
        parts = prints.view(np.uint8).reshape(-1, BLOCKS)
        pairs = set()
        for block in range(BLOCKS):
            for value in np.unique(parts[:, block]).tolist():
                if items := self.blocks.get((size, block, value)):
                    windows = np.flatnonzero(parts[:, block] == value)
                    for item in items:
                        close = np.bitwise_count(prints[windows] ^ self.prints[item]) <= RADIUS
                        pairs.update((w, item) for w in windows[close].tolist())
        return pairs


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two lists of shingles, each weighted by how often it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (place[:len(a)], place[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _items_in(doc: np.ndarray, shingles: np.ndarray, index: ItemIndex, similarity: float):
    """The items that one document holds, each with its best window."""
    place = np.searchsorted(index.values, shingles)
    hits = np.flatnonzero(index.values[np.minimum(place, len(index.values) - 1)] == shingles)
    sizes: dict[int, list[int]] = {}
    for at in hits.tolist():
        k = place[at]
        while k < len(index.values) and index.values[k] == shingles[at]:
            sizes.setdefault(int(index.sizes[index.owners[k]]), []).append(at)
            k += 1
    best: dict[int, tuple] = {}
    for size, at in sizes.items():
        length = min(size, len(doc))
        reach = max(0, size - words.SHINGLE_WORDS)
        at = np.unique(at)
        starts = np.zeros(len(doc) + 1, np.int64)
        np.add.at(starts, np.maximum(at - reach, 0), 1)
        np.add.at(starts, at + 1, -1)
        starts = np.unique(np.minimum(np.flatnonzero(np.cumsum(starts)), len(doc) - length))
        for part in np.array_split(starts, -(-len(starts) // WINDOWS)):
            for window, item in index.near(simhash(doc, part, length), size):
                start = int(part[window])
                held = shingles[start:start + max(1, length - words.SHINGLE_WORDS + 1)]
                alike = weighted_similarity(held, index.shingles[item])
                if alike >= similarity and (item not in best or alike > best[item][2]):
                    best[item] = (start, length, alike)
    return best


def _search(index: ItemIndex, similarity: float):
    def run(batches):
        quick = np.zeros(1 << 20, bool)
        quick[index.values & np.uint64(len(quick) - 1)] = True
        for batch in batches:
            for rows in words.row_pieces(batch, "text"):
                found = words.hash_words(rows.column("text"))
                values, first = words.hash_shingles(found)
                maybe = np.flatnonzero(quick[values & np.uint64(len(quick) - 1)])
                at = np.minimum(np.searchsorted(index.values, values[maybe]), len(index.values) - 1)
                hits = maybe[index.values[at] == values[maybe]]
                ids, out = rows.column("doc_id"), []
                for i in np.unique(np.searchsorted(first, hits, "right") - 1).tolist():
                    best = _items_in(found.hashes[found.first[i]:found.first[i + 1]], values[first[i]:first[i + 1]], index, similarity)
                    out += [(ids[i].as_py(), index.ids[item], *rest) for item, rest in sorted(best.items())]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [f.split()[0] for f in FOUND.split(", ")])
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Where documents hold a benchmark item, word for word or nearly so.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the benchmark. Returns one row per
    document and item found: ``doc_id``, ``item_id``, the best window (``first_word``, ``n_words``) and its
    weighted shingle ``similarity``, which is at least the one asked for. Rows without an id, texts without
    words and other columns are ignored; equal items are each reported.

    A window that shares no shingle with an item can't be similar to it, so fingerprints are only made where
    documents share one. The documents are read once for every ITEMS_PER_PASS items and never shuffled.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator()
    found = docs.sparkSession.createDataFrame([], FOUND)
    while part := list(islice(items, ITEMS_PER_PASS)):
        index = ItemIndex([row.item_id for row in part], [row.text for row in part])
        if len(index.values):
            found = found.union(docs.mapInArrow(_search(index, similarity), FOUND))
    return found
