"""Words and five-word shingles of whole Arrow string columns, hashed with numpy.

A word is a run of bytes other than space and U+0009 to U+000D; A-Z count as a-z. All functions treat
null texts as empty and handle a column in pieces, so memory stays near the size of the text itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Shingle hashes have 48 bits, which leaves 16 for the row when a whole column is sorted at once.
SHINGLE_BITS = 48
MAX_ROWS = 1 << 16
_PIECE = 1 << 20
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; several times faster than ``np.unique`` on random integers."""
    x = np.sort(x)
    keep = np.ones(len(x), bool)
    keep[1:] = x[1:] != x[:-1]
    return x[keep]


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and their inverses, for hashes of runs from running sums."""
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


@dataclass
class Words:
    """Hashes of all words of a column; row ``i`` owns ``first[i]:first[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``, whose row ``i`` begins at ``offsets[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(column: pa.Array) -> Words:
    data, offsets = column_bytes(column)
    word = ~_SPACES[data]
    n = len(data)
    begin, end = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    begin[:n] = word
    begin[1:n] &= ~word[:-1]
    end[1:] = word
    end[1:n] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    both = edges[word[edges] & word[edges - 1]]  # a word touches the next row's first word
    begin[both] = end[both] = True
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end)
    hashes = np.empty(len(starts), np.uint64)
    codes, at = _byte_codes(), 0
    longest = int((ends - starts).max()) if len(starts) else 0
    size = min(n, _PIECE + longest) + 1
    base, inverse = powers(size)
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _PIECE, "right")))
        high = ends[to - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * base[:high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = mix((sums[e] - sums[s]) * inverse[s])
        at = to
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def hash_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word windows of each row in order, and the rows' first positions.

    A row of one to four words has one shingle, its whole sequence; a row without words has none.
    """
    h, counts = words.hashes, np.diff(words.first)
    mults = mix(np.arange(11, 11 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
    n = np.where(counts == 0, 0, np.maximum(counts - SHINGLE_WORDS + 1, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    total = np.zeros(len(h), np.uint64)
    for k in range(SHINGLE_WORDS):
        total[:max(0, len(h) - k)] += h[k:] * mults[k]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    at = words.first[short]
    total[at] = 0
    for k in range(SHINGLE_WORDS - 1):
        has = counts[short] > k
        total[at[has]] += h[at[has] + k] * mults[k]
    keep = np.repeat(words.first[:-1] - first[:-1], n) + np.arange(first[-1])
    return mix(total[keep]) >> np.uint64(64 - SHINGLE_BITS), first


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each row, and the rows' first positions."""
    values, first = hash_shingles(words)
    rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    pairs = distinct((rows << np.uint64(SHINGLE_BITS)) | values)
    owners = (pairs >> np.uint64(SHINGLE_BITS)).astype(np.int64)
    return pairs & np.uint64((1 << SHINGLE_BITS) - 1), np.searchsorted(owners, np.arange(len(first)))


def row_pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20):
    """Cut a batch into runs of rows whose ``column`` holds about ``most_bytes`` and at most MAX_ROWS rows."""
    sizes = np.diff(column_bytes(batch.column(column))[1])
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if i > at and (total + size > most_bytes or i - at == MAX_ROWS):
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield batch.slice(at)
