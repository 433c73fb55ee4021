"""Identify a text's language by comparing its most frequent n-grams with each language's, rank by rank."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.llm import words
from galley.llm.exchange import stored

#: Longest n-gram in bytes, and how many of the most frequent ones a profile holds.
ORDER, PROFILE = 3, 300
UNKNOWN = "und"
PREDICTED = "doc_id long, held_out boolean, lang_pred string, score double"


def _letters() -> np.ndarray:
    """Small letters for capitals, a blank for all other ASCII characters; other bytes stay."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def count_ngrams(column: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of one to ORDER bytes and their counts for each group of rows: group, n-gram, count.

    N-grams don't reach across blanks, but may start or end with one, and a blank ends every row. Their length stands in
    the top byte.
    """
    data, offsets = words.column_bytes(column)
    sizes = np.diff(offsets)
    apart = np.full(len(data) + len(sizes), 32, np.uint8)
    apart[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = _letters()[data]
    letters = np.concatenate([[32, 32], apart]).astype(np.uint64)
    last, middle, first = letters[2:], letters[1:-1], letters[:-2]
    first = np.where(middle == 32, np.uint64(32), first)
    group = np.repeat(groups, sizes + 1).astype(np.uint64)
    keys = np.sort((group << np.uint64(24) | first << np.uint64(16) | middle << np.uint64(8) | last)[(middle != 32) | (last != 32)])
    begin = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    keys, counts = keys[begin], np.diff(np.append(begin, len(keys)))
    out = []
    for length in range(1, ORDER + 1):  # shorter n-grams are the ends of the longest
        short = (keys >> np.uint64(24) << np.uint64(32)) | np.uint64(length << 24) | (keys & np.uint64((1 << 8 * length) - 1))
        order = np.argsort(short, kind="stable")
        short = short[order]
        begin = np.flatnonzero(np.concatenate([short[:1] == short[:1], short[1:] != short[:-1]]))
        if len(begin):
            keep = (short[begin] & np.uint64((1 << 8 * length) - 1)) != np.uint64(int.from_bytes(b" " * length))
            out.append((short[begin][keep], np.add.reduceat(counts[order], begin)[keep]))
    if not out:
        return (np.empty(0, np.int64),) * 3
    keys, counts = (np.concatenate(x) for x in zip(*out))
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), counts


def _corpus_counts(batches):
    for batch in batches:
        for rows in words.row_pieces(batch, "text"):
            names, groups = np.unique(np.array(rows.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            group, grams, counts = count_ngrams(rows.column("text"), groups)
            yield pa.RecordBatch.from_arrays([pa.array(names[group], pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


class Profiles:
    """The n-grams of all languages with their rank in each; PROFILE stands for n-grams out of place."""

    def __init__(self, rows: list):
        self.languages = sorted({row["lang"] for row in rows})
        self.grams = np.unique([row["gram"] for row in rows]) if rows else np.empty(0, np.int64)
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), PROFILE, np.int64)
        for row in rows:
            self.ranks[self.languages.index(row["lang"]), np.searchsorted(self.grams, row["gram"])] = row["rank"]

    def distances(self, column: pa.Array) -> np.ndarray:
        """Mean out-of-place distance of each text to each language, from 0 to 1."""
        n = len(column)
        row, grams, counts = count_ngrams(column, np.arange(n))
        order = np.lexsort((grams, -counts, row))
        row, grams = row[order], grams[order]
        rank = np.arange(len(row)) - np.searchsorted(row, np.arange(n + 1))[row]
        top = rank < PROFILE
        row, grams, rank = row[top], grams[top], rank[top]
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        place = np.where(self.grams[place] == grams, place, len(self.grams))
        used = np.maximum(np.bincount(row, minlength=n), 1) * PROFILE
        out_of_place = lambda ranks: np.where(ranks[place] == PROFILE, PROFILE, np.abs(ranks[place] - rank))
        return np.stack([np.bincount(row, out_of_place(ranks), n) / used for ranks in self.ranks])


def _predicted(profiles: Profiles):
    def run(batches):
        for batch in batches:
            for rows in words.row_pieces(batch, "text"):
                known = rows.column("has_letters").to_numpy(zero_copy_only=False).astype(bool) & bool(profiles.languages)
                best, score = np.zeros(len(rows), np.int64), np.zeros(len(rows))
                if profiles.languages:
                    distances = profiles.distances(rows.column("text"))
                    best = distances.argmin(axis=0)
                    near = np.sort(distances, axis=0)
                    second = near[1] if len(near) > 1 else np.ones(len(rows))
                    score = np.where(known, (second - near[0]) / np.maximum(second, 1e-9), 0.0)
                names = np.array([*profiles.languages, UNKNOWN], object)[np.where(known, best, len(profiles.languages))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"), pa.array(names, pa.string()), pa.array(score)],
                                                 [f.split()[0] for f in PREDICTED.split(", ")])
    return run


def identify_languages(docs: DataFrame, held_out) -> DataFrame:
    """Learn a profile of every language from the rows where ``held_out`` is false, and label all rows.

    Takes ``doc_id``, ``text`` and ``lang``; rows whose ``lang`` is null teach nothing, other columns are
    ignored. Returns one row per row: ``doc_id``, ``held_out``, ``lang_pred`` (``und`` for null texts, texts
    without a letter, and if nothing could be learned; the first in the alphabet of equally near languages)
    and ``score``, how much nearer the language is than the next, from 0 to 1.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), "lang", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    counts = (docs.where("NOT held_out AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(_corpus_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1)
    profiles = Profiles(stored(ranked.where(F.col("rank") < PROFILE), "profiles").collect())
    return (docs.select("doc_id", "text", "held_out", F.col("text").rlike(r"\p{L}").alias("has_letters"))
            .mapInArrow(_predicted(profiles), PREDICTED))
