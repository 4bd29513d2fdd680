"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are the majority bits of all word-shingle hashes. Two
fingerprints at most ``2 r`` bits apart have a common variant at most ``r``
bits from each, so every distinct fingerprint emits all its variants within
half the distance and those that meet on a variant are linked: no bucket to
miss a pair, and no comparison of all with all. Connected fingerprints form a
group, named by its smallest document id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.text import Slice, slices, words
from tidelog.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2


def _fingerprints(part: Slice, shingle_words: int) -> np.ndarray:
    """Each document's fingerprint as an unsigned 64-bit number."""
    found = words(part)
    out = np.zeros(len(part.offsets) - 1, np.uint64)
    if not len(found.starts):
        return out
    # One space between words, so that a shingle is one run of bytes.
    length = found.ends - found.starts
    starts = np.cumsum(length + 1) - length - 1
    inside = np.ones(len(found.starts) + int(length.sum()), bool)
    inside[starts + length] = False
    joined = np.full(len(inside), 0x20, np.uint8)
    word_bytes = np.zeros(len(found.data) + 1, np.int8)
    word_bytes[found.starts] += 1
    np.add.at(word_bytes, found.ends, -1)
    joined[inside] = found.data[np.cumsum(word_bytes[:-1]).astype(bool)]
    joined = joined.tobytes()

    counts = np.diff(found.first)
    each = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))  # shorter: one, of all words
    doc = np.repeat(np.arange(len(counts)), each)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each) + found.first[doc]
    end = np.minimum(begin + shingle_words, found.first[doc + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[begin].tolist(), (starts[end] + length[end]).tolist())), np.uint64, len(doc)
    )
    full = np.flatnonzero(each)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, (np.cumsum(each) - each)[full], axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * ones > each[full, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprint_udf(shingle_words: int = SHINGLE_WORDS):
    """A column function: text to its 64-bit fingerprint (null and texts without a word: 0)."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, shingle_words) for part in slices(texts)]
        return pa.array(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64))

    return fingerprint


def flips(max_bits: int) -> list[int]:
    """Every mask of at most ``max_bits`` set bits, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in chosen) for n in range(max_bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    All that meet on a variant lie within the ball around it, hence within
    twice its radius of each other: an edge to the smallest of them connects
    them without listing their pairs. An odd distance takes the next larger
    ball, and pairs beyond the distance are sorted out one by one; a ball's
    size bounds the pairs of a variant.
    """
    masks = F.array(*map(F.lit, flips((max_bits + 1) // 2)))
    met = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    met = met.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    if max_bits % 2 == 0:
        lowest = F.min("fingerprint").over(Window.partitionBy("variant"))
        pairs = met.select(F.col("fingerprint").alias("a"), lowest.alias("b")).filter("a <> b")
    else:
        left, right = met.withColumnRenamed("fingerprint", "a"), met.withColumnRenamed("fingerprint", "b")
        pairs = left.join(right, "variant").filter("a > b").select("a", "b")
    return pairs.distinct().filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def _grouped(own: DataFrame, max_bits: int) -> DataFrame:
    """Add root (one value for each group) and component_id to rows with a fingerprint."""
    distinct = cut_lineage(own.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    joined = connected_components(links(distinct, max_bits))
    root = F.coalesce("root", "fingerprint")
    rooted = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", root.alias("root"), "smallest")
    named = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return own.join(cut_lineage(rooted.join(named, "root").select("fingerprint", "root", "component_id")), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (bigint) and component_id, the smallest doc_id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows each keep their row. A null doc_id gets a component too,
    which is null only if no member has an id. No rows give no rows.
    """
    own = cut_lineage(docs.select("doc_id", fingerprint_udf(shingle_words)("text").alias("fingerprint")))
    return _grouped(own, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, all columns kept, without near duplicates: each group's row with the smallest doc_id stays.

    A row without an id stays only if no row of its group has one. Of rows
    that share id and text, one stays.
    """
    text_hash = F.xxhash64("text")
    own = cut_lineage(docs.select("doc_id", text_hash.alias("text_hash"), fingerprint_udf(shingle_words)("text").alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    kept = _grouped(own, max_bits).groupBy("root").agg(first).select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("doc_id").alias("_of"), text_hash.alias("_own"))
    found = packed.join(kept, F.col("_of").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_hash")))
    nth = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_hash"))
    return found.withColumn("_nth", nth).filter("_nth = 1").select("_row.*")
