"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are no more lengths than a sequence has tokens. Spark counts them,
the packing is worked out on those counts, and every piece then looks its place up by length and rank.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from galley.llm import words
from galley.llm.exchange import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: ``tiktoken`` is several times faster, but fails on about a million white-space characters in a row.
MOST_CHARACTERS = 500_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary from a rank file; the strings of special tokens are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def load_encoder(folder: str) -> Callable[[str], list[int]]:
    """Encode texts as the tokenizer file in ``folder`` says, where the strings of special tokens have ids of their own."""
    encoding, tokenizer = load_encoding(os.path.join(folder, VOCABULARY)), Tokenizer.from_file(os.path.join(folder, TOKENIZER))
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if len(text) > MOST_CHARACTERS or any(token in text for token in special):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return encoding.encode_ordinary(text)
    return encode


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; if it is longer than ``most``, only the first is shorter."""
    first = length % most or most
    return [(0, first), *((start, most) for start in range(first, length, most))]


def _tokenised(folder: str, most: int, with_ids: bool):
    def run(batches):
        encode = load_encoder(folder)
        task, ranks = TaskContext.get().partitionId(), defaultdict(int)
        names = [f.split()[0] for f in PIECES.split(", ")] + ["ids"] * with_ids
        for batch in batches:
            for rows in words.row_pieces(batch, "text", 2 << 20):
                out = []
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), most)):
                        own = ids[start:start + length]
                        out.append((doc_id, piece, start, length, zlib.crc32(own.tobytes()), task, ranks[length], *[own] * with_ids))
                        ranks[length] += 1
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, *[pa.list_(pa.int64())] * with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    return run


class Packing:
    """Sequences in groups that are filled alike, from how many pieces there are of each length.

    ``slots`` lists (length, first rank, count, first sequence, ranks per sequence, offset): the pieces of that
    length from that rank on go one after the other into sequences numbered from ``first sequence``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n}
        self.capacity, self.sequences = capacity, 0
        self.ranks: dict[int, int] = defaultdict(int)
        self.slots: list[tuple[int, int, int, int, int, int]] = []
        self._reduce()
        self._best_fit()

    def _place(self, length: int, sequences: int, first: int, each: int, offset: int) -> None:
        self.slots.append((length, self.ranks[length], sequences * each, first, each, offset))
        self.ranks[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def _reduce(self) -> None:
        """Fix sequences that no other filling can better (Martello and Toth's dominance).

        For the longest piece, a single partner that fills the rest exactly dominates every other set, and so
        does the longest partner that fits if the two shortest pieces together don't fit in its stead.
        """
        while self.left:
            longest = max(self.left)
            room = self.capacity - longest
            fitting = [length for length in self.left if length <= room]
            if longest <= room:
                return  # two of the longest fit together, so larger sets come into play
            if not fitting:
                partner = 0
            else:
                partner, low = max(fitting), sorted(fitting)[:2]
                pair = 2 * low[0] if self.left[low[0]] > 1 else sum(low) if len(low) > 1 else room + 1
                if partner < room and pair <= room:
                    return
            n = min(self.left[longest], self.left[partner]) if partner else self.left[longest]
            first, self.sequences = self.sequences, self.sequences + n
            self._place(longest, n, first, 1, 0)
            if partner:
                self._place(partner, n, first, 1, longest)

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that has room; equal steps are taken at once."""
        open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        while self.left:
            length = max(self.left)
            room = min((r for r in open_by_room if r >= length), default=None)
            if room is None:
                room = self.capacity
                first, n = self.sequences, max(1, self.left[length] // (room // length))
                self.sequences += n
            else:
                first, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
            each = min(room // length, self.left[length])
            used = min(n, self.left[length] // each)
            self._place(length, used, first, each, self.capacity - room)
            for r, begin, count in ((room - each * length, first, used), (room, first + used, n - used)):
                if r and count:
                    open_by_room[r].append((begin, count))


def _placed(slots: list[tuple[int, int, int, int, int, int]]):
    table = np.array(sorted(slots), np.int64)
    keys = table[:, 0] << 44 | table[:, 1]

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = table[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            step = rank - slot[:, 1]
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("rank", "ids")}
            columns |= {"sequence_id": pa.array(slot[:, 3] + step // slot[:, 4]), "offset": pa.array(slot[:, 5] + step % slot[:, 4] * length)}
            columns |= {"ids": batch.column("ids")} if "ids" in batch.schema.names else {}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and give every piece its place in a training sequence.

    Takes ``doc_id`` and ``text`` (null counts as empty); other columns are ignored. A document is its token
    ids and one id 0; only documents longer than a sequence are cut. Returns one row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, and ``ids`` if ``with_ids``.
    Pieces of a sequence fill it from offset 0 without gaps. An empty table gives no rows.

    ``tokenizer_dir`` (else the environment variable TOKENIZER_DIR) must be readable by every executor.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    schema = PIECES + ", ids array<long>" * with_ids
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_tokenised(folder, sequence_tokens, with_ids), schema), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before")).drop("task", "before")
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "rank"]
    result = PLACED + ", ids array<long>" * with_ids
    if not counts:
        return docs.sparkSession.createDataFrame([], result)
    return ranked.select(*names).mapInArrow(_placed(Packing(counts, sequence_tokens).slots), result)
