"""Ranked lexical search: the best documents for each of many queries.

Documents become vectors of whole-number impacts, ordered by length and cut into buckets. A query skips every bucket
whose longest vector can't reach its tenth-best score so far, then every document whose rare terms and remaining length
can't; scores of the rest are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.llm.exchange import flat, lists, stored

BEST = 10
#: Queries answered in one pass over the documents; more queries take more passes.
QUERIES_PER_PASS = 1000
#: Documents that give the first thresholds. A larger number prunes earlier but never changes a result.
SEED_DOCUMENTS = 5000
BUCKET = 256

# A-Z become a-z, digits and everything beyond ASCII stay, all other bytes become blanks.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _vectors(docs: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and its counts of the terms that some query holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found, n = np.unique(np.array([ids[w] for w in words if w in ids], np.int64), return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(n)
            cuts = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
            join = lambda parts: lists(np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), join(terms), join(counts)],
                                             ["doc_id", "n", "terms", "counts"])
    return stored(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>"), "term-counts")


def _holders(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each query term; tasks add up their own documents first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(flat(batch.column("terms"))[0], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    out = np.zeros(n_terms, np.int64)
    for row in vectors.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row.term] = row.df
    return out


class Queries:
    """A block of queries as rows of a matrix of term counts, with the weights that all documents share."""

    def __init__(self, texts: list[list[int]], df: np.ndarray, n_docs: int, n_terms: int):
        self.matrix = np.zeros((len(texts), len(df)))
        for i, terms in enumerate(texts):
            np.add.at(self.matrix[i], terms, 1)
        self.weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        self.n_docs, self.n_terms = n_docs, n_terms
        #: Terms that few documents hold carry most of a high score; documents are tested on them first.
        self.rare = df * 100 < n_docs
        self.length = np.linalg.norm(self.matrix, axis=1)
        self.common_length = np.linalg.norm(self.matrix[:, ~self.rare], axis=1)

    def impacts(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What each count adds to a score for each occurrence in the query."""
        m = 25 + (75 * sizes * self.n_docs) // self.n_terms
        tf = counts.astype(np.int64)
        return self.weights[terms] * ((1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(m, np.diff(first))))


def _search(queries: Queries, least: np.ndarray):
    """Rank the documents of a task, longest impact vectors first. ``least`` has a known lower bound of each query's tenth score."""
    def best_of(query: np.ndarray, score: np.ndarray, doc: np.ndarray):
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < BEST
        return query[keep], score[keep], doc[keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = tuple(np.empty(0, np.int64) for _ in range(3))
        floor = least.copy()
        for batch in batches:
            ids, sizes = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            (terms, first), counts = flat(batch.column("terms")), flat(batch.column("counts"))[0]
            impacts = queries.impacts(sizes, terms, counts, first)
            for at in range(0, len(ids), BUCKET):
                to = min(at + BUCKET, len(ids))
                own = slice(first[at], first[to])
                vectors = np.zeros((to - at, len(queries.weights)))
                vectors[np.repeat(np.arange(to - at), np.diff(first[at:to + 1])), terms[own]] = impacts[own]
                # Bounds may be off in the last digits, which the factor makes up for.
                longest = np.linalg.norm(vectors, axis=1).max() * (1 + 1e-9)
                active = np.flatnonzero(queries.length * longest >= floor)
                if not len(active):
                    continue
                held = queries.rare & vectors.any(0)
                rest = np.linalg.norm(vectors[:, ~queries.rare], axis=1)
                bound = queries.matrix[np.ix_(active, held)] @ vectors[:, held].T + np.outer(queries.common_length[active], rest)
                able = bound * (1 + 1e-9) >= floor[active, None]
                rows, columns = np.flatnonzero(able.any(1)), np.flatnonzero(able.any(0))
                # Products and sums of whole numbers below 2 ** 53 are exact in doubles; longer queries use integers.
                exact = np.float64 if queries.matrix.sum(1).max() * vectors.max(initial=0) < 2 ** 53 else np.int64
                scores = (queries.matrix[active[rows]].astype(exact) @ vectors[columns].T.astype(exact)).astype(np.int64)
                row, column = np.nonzero((scores > 0) & (scores >= floor[active[rows], None]))
                new = active[rows[row]], scores[row, column], ids[at + columns[column]]
                found = best_of(*(np.concatenate(pair) for pair in zip(found, new)))
                full, tenth = np.unique(found[0], return_counts=True)
                last = np.cumsum(tenth) - 1
                floor[full[tenth == BEST]] = np.maximum(floor[full[tenth == BEST]], found[1][last[tenth == BEST]])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "score", "doc_id"])
    return run


def _rank(docs: DataFrame, texts: list[list[bytes]]) -> DataFrame:
    ids = {term: i for i, term in enumerate(sorted({t for text in texts for t in text}))}
    vectors = _vectors(docs, ids)
    n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    queries = Queries([[ids[t] for t in text] for text in texts], _holders(vectors, len(ids)), n_docs, n_terms)
    schema, place = "query long, score long, doc_id long", Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= BEST)

    searched = vectors.where("doc_id IS NOT NULL AND size(terms) > 0")
    least = np.ones(len(texts))
    seeds = searched.sample(min(1.0, SEED_DOCUMENTS / max(n_docs, 1)), seed=1)
    for row in best(seeds.mapInArrow(_search(queries, least), schema)).where(F.col("rank") == BEST).collect():
        least[row.query] = row.score

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (terms, first), counts = flat(batch.column("terms")), flat(batch.column("counts"))[0]
            squares = np.concatenate([[0], np.cumsum(queries.impacts(batch.column("n").to_numpy(), terms, counts, first).astype(np.float64) ** 2)])
            yield batch.append_column("length", pa.array(np.sqrt(np.diff(squares[first]).clip(0))))

    ordered = (searched.mapInArrow(lengths, "doc_id long, n long, terms array<int>, counts array<int>, length double")
               .repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length")))
    return best(ordered.mapInArrow(_search(queries, least), schema))


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``): ``(item_id, rank, doc_id, score)``.

    Scores grow with a term's rarity and count and shrink with the document's length (BM25 in whole numbers). Equal
    scores rank by ``doc_id``; only scores above 0 count. Repeated rows rank as often as they occur. Documents without a
    ``doc_id`` count in the statistics but aren't ranked, and texts without terms find nothing. The items are the
    query set: they pass through the driver, a thousand at a time, and each block reads all documents.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    results, block = [], []

    def answer() -> None:
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query long, item_id {kind}")
        found = _rank(docs, [terms_of(row.text) for row in block])
        results.append(found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
        block.clear()

    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == QUERIES_PER_PASS:
            answer()
    if block or not results:
        answer()
    return reduce(DataFrame.union, results)
