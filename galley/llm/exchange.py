"""Ask the whole corpus about keys, without a row per key.

Rows are handled in chunks. Each chunk sends its distinct keys once, packed by range of the key space; each
range is merged with numpy and answers every chunk. A key that occurs in every document costs one entry per
chunk, so no key is hot. The numbers of chunks and of ranges follow the size of the texts, so none gets large.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.session import work_dir

CHUNK_BYTES = 4 << 20
RANGES_PER_CHUNK = 2
LONGS = pa.list_(pa.int64())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_chunks(n_bytes: int | None) -> int:
    """How many chunks rows of that size in all are dealt into; null is the size of no rows."""
    return max(1, -(-(n_bytes or 0) // CHUNK_BYTES))


def in_chunks(rows: DataFrame, key: str, chunks: int) -> DataFrame:
    """Add the column ``chunk``, which deals rows out evenly by the hash of ``key``."""
    return rows.withColumn("chunk", F.pmod(F.xxhash64(key), F.lit(chunks)))


def lists(values: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose row ``i`` is ``values[cuts[i]:cuts[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the rows' first positions; null lists are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.array([0 if n is None else n for n in column.value_lengths().to_pylist()], np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def _ask(ask: Callable, shards: int, bits: int):
    def run(table: pa.Table) -> pa.Table:
        keys, values = ask(table)
        edges = [(i << bits) // shards for i in range(shards)]
        cuts = np.concatenate([np.searchsorted(keys, np.array(edges, keys.dtype)), [len(keys)]])
        full = np.flatnonzero(np.diff(cuts))
        cuts = np.concatenate([[0], cuts[full + 1]]) if len(full) else np.zeros(1, np.int64)
        return pa.table({"chunk": pa.array(np.full(len(full), table.column("chunk")[0].as_py())),
                         "shard": pa.array(full.astype(np.int32)), "keys": lists(keys.astype(np.int64), cuts),
                         "value": lists(values.astype(np.int64), cuts)})
    return run


def _merge(combine: str):
    def run(table: pa.Table) -> pa.Table:
        keys, cuts = flat(table.column("keys"))
        order = np.argsort(keys)
        keys, values = keys[order], flat(table.column("value"))[0][order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        begin = np.flatnonzero(new)
        if combine == "sum":
            merged = np.add.reduceat(values, begin)
            answer = np.empty(len(keys), np.int64)
            answer[order] = 2 * merged[np.cumsum(new) - 1] + new
            return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"), "answer": lists(answer, cuts)})
        merged = (np.minimum.reduceat(values, begin) != np.maximum.reduceat(values, begin)).astype(np.int64)
        answer = np.empty(len(keys), np.int64)
        answer[order] = merged[np.cumsum(new) - 1]
        return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"), "answer": lists(answer, cuts)})
    return run


def _tell(tell: Callable):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        return tell(table, flat(answers.column("answer"))[0])
    return run


def consult(rows: DataFrame, key: str, n_bytes: int | None, ask: Callable, combine: str, tell: Callable, schema: str, bits: int) -> DataFrame:
    """Let chunks of ``rows`` ask about their keys and use the answers.

    Rows are dealt into chunks by the hash of the column ``key``, as many as ``n_bytes``, their size in all, needs.
    ``ask(table)`` returns a chunk's keys in ascending order, below ``2 ** bits``, and a value for each.
    ``combine`` says how values of one key meet: ``differ`` (1 if any two differ, else 0) or ``sum`` (twice the
    sum; 1 is added for just one of the chunks that ask, so that distinct keys can be counted).
    ``tell(table, answers)`` gets the answers in the same order and returns rows of ``schema``.
    """
    chunks = count_chunks(n_bytes)
    rows, shards = in_chunks(rows, key, chunks), RANGES_PER_CHUNK * chunks
    sent = rows.groupBy("chunk").applyInArrow(_ask(ask, shards, bits), "chunk long, shard int, keys array<long>, value array<long>")
    answers = sent.groupBy("shard").applyInArrow(_merge(combine), "chunk long, shard int, answer array<long>")
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_tell(tell), schema)


def _owned_keys(table: pa.Table):
    """Each key with its least and greatest owner, which is enough to see whether owners differ."""
    keys, first = flat(table.column("keys"))
    owners = np.repeat(table.column("owner").to_numpy(), np.diff(first))
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    outer = np.ones(len(keys), bool)
    outer[1:-1] = (keys[1:-1] != keys[:-2]) | (keys[1:-1] != keys[2:])
    return keys[outer], owners[outer]


def _cut_to_shared(table: pa.Table, answers: np.ndarray) -> pa.Table:
    asked, _ = _owned_keys(table)
    keys, first = flat(table.column("keys"))
    keep = answers[np.searchsorted(asked, keys)] > 0 if len(keys) else np.empty(0, bool)
    cuts = np.concatenate([[0], np.cumsum(keep)])[first]
    full = pa.array(np.diff(cuts) > 0)
    columns = {c: lists(flat(table.column(c))[0][keep], cuts) if pa.types.is_list(table.schema.field(c).type)
               else table.column(c) for c in table.column_names if c != "chunk"}
    return pa.table(columns).filter(full)


def keep_shared(rows: DataFrame, key: str, n_bytes: int | None, bits: int) -> DataFrame:
    """Cut the rows' lists to the entries whose key some other owner has as well.

    ``rows`` has ``owner`` (long), ``keys`` (array<long>) and any further columns; other lists run parallel to
    ``keys`` and are cut alike. Rows left without entries go. ``key`` and ``n_bytes`` are those of ``consult``.
    """
    return consult(rows, key, n_bytes, _owned_keys, "differ", _cut_to_shared, rows.schema, bits)


def with_texts(pairs: DataFrame, docs: DataFrame, a: str, b: str) -> DataFrame:
    """Add the texts of the documents ``a`` and ``b`` as ``text`` and ``other_text``.

    Both joins read the same unrenamed table, so its one shuffle serves them both; merging keeps texts out of
    broadcasts at every size.
    """
    one, two = docs.select("doc_id", "text").hint("merge").alias("one"), docs.select("doc_id", "text").hint("merge").alias("two")
    return (pairs.alias("pairs").join(one, F.col(f"pairs.{a}") == F.col("one.doc_id"))
            .join(two, F.col(f"pairs.{b}") == F.col("two.doc_id"))
            .select("pairs.*", F.col("one.text").alias("text"), F.col("two.text").alias("other_text")))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of links between ids: columns ``id`` and ``component`` (the smallest id reached).

    Every round gives each id the smallest label among its neighbours and then that label's own label, so
    chains shorten by more than half a round. Only ids with links appear.
    """
    both = stored(links.select(F.col(a).alias("id"), F.col(b).alias("other"))
                  .union(links.select(F.col(b), F.col(a))).distinct(), "links")
    labels = stored(both.groupBy("id").agg(F.min(F.least("id", "other")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("other"), "component"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        hop = labels.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        moved = stored(labels.join(hop, "component").join(near, "id")
                       .select("id", F.least("component", "jump", "near").alias("component"),
                               (F.least("jump", "near") < F.col("component")).alias("moved")), "labels")
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
