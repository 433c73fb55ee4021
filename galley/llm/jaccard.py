"""Groups of near-copies: an exact n-gram Jaccard join.

Every document is its set of five-word shingles in one global order, that of the shingle hashes. Two sets
that are similar enough share part of their first elements, so only those are compared across the corpus, and
most documents drop out there. What remains is linked through a prefix tree of the ordered sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm import exchange, words
from galley.llm.exchange import stored

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Linked sets share at least this percentage of their length among their first (100 - PERCENT + MARGIN) percent.
MARGIN = 5
#: Elements that the walk through the prefix tree compares at a time.
STEP = 64
#: Documents compared with as many others in one task.
BLOCK = 1000


def _first_elements(percent: int):
    def run(batches):
        for batch in batches:
            for rows in words.row_pieces(batch, "text"):
                values, first = words.shingle_sets(words.hash_words(rows.column("text")))
                n = np.diff(first)
                sums = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(words.mix(values), out=sums[1:])
                owner = words.mix(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64)) >> np.uint64(1)
                length = np.minimum(n, n * (100 - percent + MARGIN) // 100 + 1)
                cuts = np.concatenate([[0], np.cumsum(length)])
                keys = values[np.repeat(first[:-1] - cuts[:-1], length) + np.arange(cuts[-1])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(n), pa.array(owner.astype(np.int64)),
                     exchange.lists(keys.astype(np.int64), cuts)], ["doc_id", "n_shingles", "owner", "keys"])
    return run


def linked_sets(query: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Which of the ordered ``sets`` are similar enough to the ordered set ``query``.

    The sets form a prefix tree: taken in lexicographic order, each continues the path of the one before it
    from where they part, and so takes over the overlap counted up to there. A path is left as soon as the
    elements that remain on either side can't reach the overlap needed.
    """
    linked = np.zeros(len(sets), bool)
    path, overlap = np.empty(0, query.dtype), np.zeros(1, np.int64)
    for i in sorted(range(len(sets)), key=lambda i: sets[i].tobytes()):
        s = sets[i]
        known = min(len(path), len(s), len(overlap) - 1)
        parted = np.flatnonzero(path[:known] != s[:known])
        at = int(parted[0]) if len(parted) else known
        counts, need = [overlap[:at + 1]], -(-percent * (len(s) + len(query)) // (100 + percent))
        found = int(overlap[at])
        while at < len(s) and found + min(len(s) - at, len(query) - int(np.searchsorted(query, s[at]))) >= need:
            part = s[at:at + STEP]
            place = np.minimum(np.searchsorted(query, part), len(query) - 1)
            counts.append(found + np.cumsum(query[place] == part))
            found, at = int(counts[-1][-1]), at + len(part)
        path, overlap = s, np.concatenate(counts)
        linked[i] = at == len(s) and found >= need
    return linked


def _count_shingles(table: pa.Table):
    return np.unique(words.shingle_sets(words.hash_words(table.column("text")))[0].astype(np.int64), return_counts=True)


def _rarest_shared(percent: int):
    """Each candidate's rarest shingles, if enough of its set occurs elsewhere; those of no other document are left out."""
    def run(table: pa.Table, answers: np.ndarray) -> pa.Table:
        values, first = words.shingle_sets(words.hash_words(table.column("text")))
        asked = words.distinct(values)
        holders = (answers >> 1)[np.searchsorted(asked, values)] if len(values) else values.astype(np.int64)
        out = []
        for doc_id, a, b in zip(table.column("doc_id").to_pylist(), first[:-1], first[1:]):
            shared = np.flatnonzero(holders[a:b] > 1) + a
            spare = (b - a) * (100 - percent) // 100  # elements that a linked set may lack
            left = spare + 1 - (b - a - len(shared))
            if left > 0:
                rarest = shared[np.lexsort((values[shared], holders[shared]))[:left]]
                out.append({"doc_id": doc_id, "keys": values[rarest].astype(np.int64)})
        return pa.Table.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("keys", exchange.LONGS)]))
    return run


def _verified(percent: int):
    def run(batches):
        for batch in batches:
            for rows in words.row_pieces(batch, "text"):
                a, b = (rows.column(c).to_numpy() for c in ("a", "b"))
                targets, place = np.unique(b, return_index=True)
                sets, first = words.shingle_sets(words.hash_words(rows.column("text")))
                other, start = words.shingle_sets(words.hash_words(rows.column("other_text").take(pa.array(place))))
                keep = np.zeros(len(a), bool)
                for i, target in enumerate(targets):
                    at = np.flatnonzero(b == target)
                    keep[at] = linked_sets(other[start[i]:start[i + 1]], [sets[first[k]:first[k + 1]] for k in at], percent)
                yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])
    return run


def _links_between(percent: int):
    """Links that join different groups, among the documents of one table, by counting overlaps in inverted lists."""
    def run(table: pa.Table) -> pa.Table:
        values, first = exchange.flat(table.column("shingles"))
        ids, group, n = table.column("doc_id").to_numpy(), table.column("component").to_numpy().copy(), np.diff(first)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(ids)), n)[order]
        places = np.argsort(order)
        largest, sizes = np.unique(group, return_counts=True)
        out = []
        for x in np.flatnonzero(group != largest[sizes.argmax()]):
            own = values[places[first[x]:first[x + 1]]]
            low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            lists = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            both = np.bincount(owners[lists], minlength=len(ids))
            linked = np.flatnonzero((100 * both >= percent * (n[x] + n - both)) & (group != group[x]))
            for y in linked:
                if group[y] != group[x]:
                    out.append((max(ids[x], ids[y]), min(ids[x], ids[y])))
                    group[group == group[y]] = group[x]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})
    return run


def _shingles(batches):
    for batch in batches:
        for rows in words.row_pieces(batch, "text"):
            values, first = words.shingle_sets(words.hash_words(rows.column("text")))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), exchange.lists(values.astype(np.int64), first)], ["doc_id", "shingles"])


def _between_groups(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the groups that meet in an element: ``members`` has ``key``, ``doc_id`` and ``component``.

    Elements with the same holders are settled together. Large sets of holders are dealt into blocks, and every
    two blocks are compared in a task of their own.
    """
    held = (members.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("holders"),
                                       F.min("component").alias("c0"), F.max("component").alias("c1"))
            .where("c0 <> c1").groupBy("n", "holders").agg(F.min("key").alias("key")))
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks)
    dealt = (members.join(held, "key").select("key", "doc_id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .select("doc_id", "component", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    sets = texts.join(dealt.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_shingles, "doc_id long, shingles array<long>")
    return dealt.join(sets, "doc_id").groupBy("key", "i", "j").applyInArrow(_links_between(percent), "a long, b long")


def near_copy_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or in chains.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per row with a ``doc_id``:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group. Texts that are
    null or have no word have no shingles and stay alone. Equal sets are compared once, by their hash.

    Few documents share enough of their first elements with any other. Those are ordered anew, rarest elements
    first, and compared in two turns. First every shared element names its smallest holder, and all its other
    holders are compared with that one; this joins most copies without listing pairs. Then, wherever holders of
    an element still are in different groups, those groups are compared in full.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sets = stored(docs.mapInArrow(_first_elements(percent), "doc_id long, n_shingles long, owner long, keys array<long>"), "shingles")
    full = sets.where("n_shingles > 0")
    same = full.groupBy("owner", "n_shingles").agg(F.min("doc_id").alias("first_doc"))
    shared = exchange.keep_shared(full, "doc_id", full.agg(8 * F.sum("n_shingles")).first()[0], words.SHINGLE_BITS)
    alive = stored(shared.where(F.size("keys") * 100 >= MARGIN * F.col("n_shingles")).select("doc_id")
                   .join(same.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi"), "candidates")
    texts = stored(docs.join(alive, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    n_bytes = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0]
    rarest = exchange.consult(texts, "doc_id", n_bytes, _count_shingles, "sum", _rarest_shared(percent), "doc_id long, keys array<long>",
                              words.SHINGLE_BITS)
    members = stored(rarest.select("doc_id", F.explode("keys").alias("key"), F.col("doc_id").alias("component")), "members")
    least = members.groupBy("key").agg(F.min("doc_id").alias("least"))
    pairs = stored(members.join(least, "key").where("doc_id <> least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct(), "pairs")
    links = stored(exchange.with_texts(pairs, texts, "a", "b").mapInArrow(_verified(percent), "a long, b long"), "links")
    groups = exchange.components(links, "a", "b").withColumnRenamed("id", "doc_id")
    members = members.drop("component").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    more = stored(_between_groups(members, texts, percent), "more-links")
    groups = exchange.components(links.union(more), "a", "b").withColumnRenamed("id", "first_doc")
    return (sets.select("doc_id", "n_shingles", "owner").join(same, ["owner", "n_shingles"], "left").join(groups, "first_doc", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_doc", "doc_id").alias("component_id")))
