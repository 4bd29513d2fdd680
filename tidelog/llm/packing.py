"""Packing documents into training sequences of a fixed length with minimum bin slack.

Which pieces share a sequence depends on their lengths alone, and there are no
more lengths than tokens in a sequence. So the counts by length are all that
the search needs, at any corpus size: a bitset of reachable sums finds the
combination that fills a sequence best, and the combination is used as often
as the counts allow. Tasks then look up each piece's place by its length and
its rank among pieces of that length.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.tokens import ids_of

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces of one length are ranked in so many groups side by side.
RANK_GROUPS = 64

VOCABULARY = "byte_bpe_50k"


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece (from 0), start, length and ids (little-endian 32-bit numbers as binary).

    Each document's ids end with id 0. Only those longer than ``capacity`` are
    cut, into full pieces behind a first one that takes the rest. Null and
    empty texts are the end id alone. ``vocabulary`` is the files' common path
    without suffix, by default in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    row = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    @F.arrow_udf("array<struct<piece int, start bigint, length bigint, ids binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        ids = ids_of(path)
        found = []
        for text in texts:
            own = ids.of(text.as_py() or "") + END_ID.to_bytes(4, "little")
            total = len(own) // 4
            first = total % capacity or capacity
            edges = [0, *range(min(first, total), total + 1, capacity)]
            found.append([{"piece": k, "start": a, "length": b - a, "ids": own[4 * a : 4 * b]} for k, (a, b) in enumerate(zip(edges, edges[1:]))])
        return pa.array(found, pa.list_(row))

    return docs.select("doc_id", F.explode(cut("text")).alias("cut")).select("doc_id", "cut.*")


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """Lengths with copies, of those that ``counts`` has, whose sum comes closest to ``room`` from below."""
    reach, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        copies, part = min(int(counts[length]), room // length), 1
        while copies:  # doubling parts give any number of copies
            part = min(part, copies)
            steps.append((length, part, reach))
            reach |= reach << (length * part) & limit
            copies -= part
            part *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            total -= length * part
            chosen[length] = chosen.get(length, 0) + part
    return chosen


@dataclass
class Plan:
    """Places by length and rank: from ``key`` (length, first rank) on, ``copies`` to each sequence."""

    keys: np.ndarray
    copies: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    total: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, _key(length, rank), "right") - 1
        nth = _key(length, rank) - self.keys[at]
        return self.sequences[at] + nth // self.copies[at], self.offsets[at] + nth % self.copies[at] * length


def _key(length, rank):
    return (length << 44) + rank


def plan(counts: np.ndarray) -> Plan:
    """Fill sequences of ``len(counts) - 1`` tokens: the longest piece left, and what fills the rest best."""
    left, used, sequence = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64), 0
    found = []
    while len(lengths := np.flatnonzero(left)):
        longest = int(lengths[-1])
        left[longest] -= 1
        chosen = fullest(left, len(counts) - 1 - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(left[length]) // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            found.append((_key(length, int(used[length])), copies, sequence, offset))
            offset += length * copies
            used[length] += times * copies
            left[length] -= times * copies
        sequence += times
    return Plan(*np.array(sorted(found), np.int64).reshape(-1, 4).T, sequence)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to every piece (a row with doc_id, piece and length, from 1 to ``capacity``).

    ``pieces`` is read twice and must give the same rows each time: pass a
    checkpoint or a written table. Sequences have no gap, and equal pieces,
    repeated rows too, each get a place of their own.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    sizes = np.zeros((capacity + 1, RANK_GROUPS), np.int64)
    for row in grouped.groupBy("length", "_group").count().collect():
        sizes[row.length, row._group] = row["count"]
    before = np.cumsum(sizes, axis=1) - sizes
    shared = pieces.sparkSession.sparkContext.broadcast((before, plan(sizes.sum(1))))

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def place(length: pa.Array, group: pa.Array, nth: pa.Array) -> pa.Array:
        first, packed = shared.value
        length = length.to_numpy()
        found = packed.place(length, first[length, group.to_numpy()] + nth.to_numpy() - 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    nth = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    placed = grouped.withColumn("_place", place("length", "_group", nth.cast("bigint")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
