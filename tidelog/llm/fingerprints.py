"""Document fingerprints from closed syncmers.

A k-mer is chosen when its smallest inner substring lies at one of its edges.
That depends on the k-mer alone, so two texts choose the same anchors wherever
they agree, whatever stands around. A fingerprint keeps the anchors with the
smallest hashes and their positions; two are compared by the anchors that they
share in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.text import mix

#: Characters of an anchor and of its inner substrings: a power of two, and a multiple of it. One k-mer in about nine is chosen.
INNER, ANCHOR = 8, 24
#: Anchors that a fingerprint keeps. Fewer than that are all there are.
KEPT = 128

#: Characters that a range of ids holds, about, and how many ranges there are at most; larger ones are ordered on disk.
RANGE_CHARS = 16 << 20
MOST_RANGES = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _inner_hashes(points: np.ndarray) -> np.ndarray:
    """A hash of each substring of INNER characters, from those of half the length."""
    hashes, span, base = mix(points.astype(np.uint64) + _BASE), 1, _BASE
    with np.errstate(over="ignore"):
        while span < INNER:
            hashes = hashes[:-span] * base + hashes[span:]
            span, base = 2 * span, base * base
    return mix(hashes)


def closed_syncmers(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the chosen k-mers. A text in which none is chosen is an anchor itself, an empty one has none."""
    if len(points) < ANCHOR:
        return _whole(points)
    small = _inner_hashes(points)
    least, span, width = small, 1, ANCHOR - INNER + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = np.flatnonzero((small[: len(least)] == least) | (small[width - 1 :] == least))
    return (at, _joint(small, at)) if len(at) else _whole(points)


def _whole(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A short text as its one anchor."""
    size = max(ANCHOR, -(-len(points) // INNER) * INNER)
    padded = np.concatenate([points, np.full(size - len(points), 0x110000, np.uint32)])
    at = np.zeros(min(len(points), 1), np.int64)
    return at, _joint(_inner_hashes(padded), at, size)


def _joint(small: np.ndarray, at: np.ndarray, size: int = ANCHOR) -> np.ndarray:
    """The hashes of whole anchors, from those of the inner substrings that make them up."""
    joint = np.zeros(len(at), np.uint64)
    for offset in range(0, size, INNER):
        joint = mix(joint * _BASE + small[at + offset])
    return joint


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept anchors in the order of their hashes: 32-bit hashes and positions."""
    at, hashes = closed_syncmers(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32))
    found, first = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_index=True)
    return found[:KEPT], at[first[:KEPT]].astype(np.uint32)


def as_text(found: tuple[np.ndarray, np.ndarray]) -> str:
    """16 hexadecimal digits for each anchor: its hash and position."""
    return np.stack(found, axis=1).astype(">u4").tobytes().hex()


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The share of both texts' anchors that they have in common in the same order, 0 to 1; two empty texts: 1.

    Only hashes below the smaller of both limits are compared: there, either
    fingerprint has all anchors of its text.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    limit = min(x[0][-1] if len(x[0]) == KEPT else 0xFFFFFFFF for x in (a, b))
    na, nb = (int(np.searchsorted(x[0], limit, "right")) for x in (a, b))
    _, ia, ib = np.intersect1d(a[0][:na], b[0][:nb], assume_unique=True, return_indices=True)
    tails: list[int] = []
    for place in b[1][ib[np.argsort(a[1][ia], kind="stable")]].tolist():
        k = bisect_left(tails, place)
        tails[k : k + 1] = [place]
    return len(tails) / (na + nb - len(tails))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, following): following is the text of the next document by ascending id; behind the last stands the first.

    Ids are cut into ranges that one task orders each; a range also gets the
    first document of the range behind it. Null texts are taken as empty, rows
    without an id come first, and rows that share an id follow each other in
    the order of their texts.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    ranges = min(-(-size // RANGE_CHARS), MOST_RANGES)
    cuts = texts.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    shared = spark.sparkContext.broadcast(np.unique(np.array(cuts, np.int64)))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right").astype(np.int32))

    number = range_of(F.col("doc_id").cast("bigint"))
    heads = docs.select("doc_id", number.alias("range")).groupBy("range").agg(F.min(F.struct("doc_id")).alias("head")).collect()
    heads.sort(key=lambda r: r.range)
    before = [(r.head.doc_id, heads[k - 1].range) for k, r in enumerate(heads)]
    first = F.broadcast(spark.createDataFrame(before, "head bigint, before int"))
    places = F.array(F.struct(F.lit(0).alias("ahead"), F.col("range")), F.struct(F.lit(1).alias("ahead"), F.col("before").alias("range")))
    places = F.explode(F.filter(places, lambda place: place["range"].isNotNull()))
    ranged = texts.withColumn("range", number).join(first, F.col("doc_id").eqNullSafe(F.col("head")), "left")
    placed = ranged.select("doc_id", "text", places.alias("place"))
    order = Window.partitionBy("place.range").orderBy("place.ahead", F.col("doc_id").asc_nulls_first(), "text")
    return placed.withColumn("following", F.lead("text").over(order)).filter("place.ahead = 0").select("doc_id", "text", "following")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, whose last quarter the start of the next document replaces.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    and near_edited and near_next: the likeness to the edited text and to the
    next document. An empty text has an empty fingerprint, which is like
    another empty one only. A single document is its own next.
    """

    @F.arrow_udf(
        "struct<n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double>"
    )
    def compare(texts: pa.Array, followings: pa.Array) -> pa.Array:
        rows, ahead = [], (None, None)
        for pair in zip(texts, followings):  # one row's strings at a time
            text, following = (x.as_py() for x in pair)
            own = ahead[1] if ahead[0] == text else fingerprint(text)
            ahead = following, fingerprint(following)  # mostly the next row's own
            moved = len(text) // 4
            edited = text[: len(text) - moved] + following[:moved]
            other = fingerprint(edited)
            digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
            rows.append((len(text), digest, as_text(own), as_text(other), likeness(own, other), likeness(own, ahead[1])))
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return with_next_text(docs).select("doc_id", compare("text", "following").alias("found")).select("doc_id", "found.*")
