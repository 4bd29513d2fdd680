"""Whole Arrow batches of texts as NumPy byte arrays: words, hashes and bounded slices.

Tasks see a batch of texts as one run of UTF-8 bytes with document offsets, so
splitting into words and hashing take a few array passes instead of a Python
step per word. Batches are worked off in slices of bounded bytes; a longer
text is a slice of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# Space, and tab to carriage return, part words; A-Z are lower-cased.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_STEP = 0x9E3779B97F4A7C17  # odd, so that powers have inverses modulo 2**64


def fold(doc_id: str, modulus: int) -> Column:
    """A stable fold of each document: crc32 of its id as text, modulo ``modulus`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(0))


@dataclass
class Slice:
    """Consecutive rows of a batch: their bytes, and where each document starts (one offset more than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a string array in slices of about ``max_bytes``; null is taken as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte ranges, and the index of each document's first word (one more than documents)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(part: Slice) -> Words:
    """Lower-case A-Z and split at white space."""
    data = LOWER[part.data]
    n = len(data)
    solid = ~IS_SPACE[data]
    before, after = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    before[1:], after[:n] = solid, solid
    edge = part.offsets
    before[edge] = False  # nothing before a document's first byte
    starts = np.flatnonzero(solid & ~before[:n])
    after[edge] = False  # nothing behind its last
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, edge))


@cache
def _random_bytes() -> np.ndarray:
    return np.random.default_rng(42).integers(1, 2**64, 256, np.uint64) | np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP, np.uint64), np.full(size, pow(_STEP, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal for equal words in any document, task or run.

    Polynomial sums up to each byte give every word's value by one subtraction.
    """
    size = 1 << max(20, int(len(found.data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(found.data) + 1, np.uint64)
    np.cumsum(_random_bytes()[found.data] * up[: len(found.data)], out=sums[1:])
    length = (found.ends - found.starts).astype(np.uint64)
    return mix((sums[found.ends] - sums[found.starts]) * down[found.starts] + length)
