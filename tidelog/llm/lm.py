"""Scoring texts with an n-gram language model held in a log-frequency Bloom filter.

Training counts every word and word pair of the corpus. The filter stores how
large a count is, in steps that grow with it: an n-gram of level 5 is entered
five times, with the steps 1 to 5. A reader probes step by step until one is
missing, so a count is never read too low, and too high for about one n-gram
in sixteen.

The filter grows with the corpus. It is cut into parts of bounded size by
n-gram hash. Each part is broadcast by itself, and tasks load one at a time, so
memory doesn't grow; loading them takes longer with every part. Interpolation
weights by the frequency of the word before are fitted on all texts, each
n-gram's own occurrence taken out.

The base score needs each word's exact count. The frequent words' counts are
broadcast, in bounded number; the rest is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import mix, slices, word_hashes, words
from tidelog.session import cut_lineage

#: Bytes of a part of the filter, about.
PART_BYTES = 1 << 25
#: Bytes of text whose n-grams a task sums up and enters in a block of the filter.
BLOCK_TEXT = 1 << 24
#: Bits of the filter for each one that is set: half of them stay unset.
ROOM = 1 / np.log(2)
FREQUENT_WORDS = 1 << 20

_PROBES = 4
_TOKENS_AT_ONCE = 1 << 20  # for each part that is loaded
_PROBED_AT_ONCE = 1 << 17
_END = np.uint64(0x1B873593CC9E2D51)  # stands behind each text's last word, and so before the next text's first
#: The least count of each level: exact up to 8, then growing by about a fifth.
LEVELS = np.unique(np.concatenate([np.arange(1, 9), np.round(8 * 1.2 ** np.arange(1, 150))]))
#: What a level stands for: the middle of the counts it covers.
_MIDDLE = np.concatenate([[0], (LEVELS + np.append(LEVELS[1:], LEVELS[-1] * 1.2) - 1) / 2])
_RATIO_BINS, _FREQUENCY_BINS = 96, 48


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All tokens' hashes, and where each text's end token stands, for about a million tokens at a time. Words have odd hashes."""
    held, waiting = [], 0
    for part in slices(texts):
        found = words(part)
        counts = np.diff(found.first)
        ends = np.cumsum(counts + 1) - 1
        hashes = np.full(len(found.starts) + len(counts), _END, np.uint64)
        inside = np.ones(len(hashes), bool)
        inside[ends] = False
        hashes[inside] = word_hashes(found) | np.uint64(1)
        held.append((hashes, ends + waiting))
        waiting += len(hashes)
        if waiting > _TOKENS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, waiting = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def pairs(hashes: np.ndarray) -> np.ndarray:
    """An even hash of each token with the one before it."""
    before = np.concatenate([[_END], hashes[:-1]])
    return mix(before * np.uint64(3) + hashes) & ~np.uint64(1)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(ngram, n): words and pairs by hash. Each task sums up what a few million tokens repeat; the sums remain to be added."""

    def count(batches):
        held, waiting = [], 0

        def summed():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            for at in range(0, len(keys), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(n[part])], ["ngram", "n"])

        for batch in batches:
            for hashes, _ in tokens(batch.column("text")):
                held += [hashes, pairs(hashes)]
                waiting += len(hashes)
                if waiting > 3_000_000:
                    yield from summed()
                    held, waiting = [], 0
        if held:
            yield from summed()

    return docs.select("text").mapInArrow(count, "ngram bigint, n bigint")


def _block(ngrams: np.ndarray, blocks: int) -> np.ndarray:
    return (ngrams.view(np.int64) >> 1) % blocks


def _bit(spread: np.ndarray, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """The bit of an n-gram's probe in a block of ``size`` bits; ``spread`` is its hash mixed once more."""
    low, high = spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32) | np.uint64(1)
    return ((low + high * np.uint64(probe)) & np.uint64(0xFFFFFFFF)) * size >> np.uint64(32)


def _enter(counted: DataFrame, blocks: int) -> DataFrame:
    """Add up the counts of each block: (ngram, n) for every word, and (block, its size in bits, its bits) once."""
    room = ROOM

    def enter(batches):
        held = [(b.column("ngram").to_numpy(), b.column("n").to_numpy()) for b in batches]
        if not held:
            return
        keys, counts = map(np.concatenate, zip(*held))
        del held
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        level = np.searchsorted(LEVELS, counts, "right")
        size = int(level.sum() * _PROBES * room) + 64
        bits = np.zeros(size, bool)
        spread = mix(keys.view(np.uint64))
        for step in range(level.max()):
            spread, level = spread[level > step], level[level > step]
            for probe in range(step * _PROBES, (step + 1) * _PROBES):
                bits[_bit(spread, probe, np.uint64(size))] = True
        word = np.flatnonzero(keys & 1)
        for at in range(0, len(word), 1 << 16):
            part = word[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(counts[part]), pa.nulls(len(part), pa.binary())], ["ngram", "n", "bits"])
        block, packed = TaskContext.get().partitionId(), np.packbits(bits, bitorder="little").tobytes()
        yield pa.RecordBatch.from_pylist([{"ngram": block, "n": size, "bits": packed}])

    block = F.pmod(F.shiftright("ngram", 1), F.lit(blocks)).cast("int")
    return counted.repartitionById(blocks, block).mapInArrow(enter, "ngram bigint, n bigint, bits binary")


@dataclass
class Part:
    """Some consecutive blocks of the filter: where each begins, in bits, and how many it has."""

    first: int
    starts: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    @staticmethod
    def of(rows: list) -> Part:
        """From rows of (block, size, bits). A block without n-grams has one bit, which is unset."""
        first = rows[0].ngram
        starts, sizes = np.zeros(rows[-1].ngram - first + 1, np.uint64), np.ones(rows[-1].ngram - first + 1, np.uint64)
        at = 1
        for row in rows:
            starts[row.ngram - first], sizes[row.ngram - first] = at * 8, row.n
            at += len(row.bits)
        return Part(first, starts, sizes, np.frombuffer(b"\0" + b"".join(row.bits for row in rows), np.uint8))

    def levels(self, ngrams: np.ndarray, block: np.ndarray) -> np.ndarray:
        level, left, spread = np.zeros(len(ngrams), np.uint8), np.arange(len(ngrams)), mix(ngrams)
        starts, sizes = self.starts[block - self.first], self.sizes[block - self.first]
        for step in range(len(LEVELS)):
            for probe in range(step * _PROBES, (step + 1) * _PROBES):
                bit = starts + _bit(spread, probe, sizes)
                found = (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                left, spread, starts, sizes = left[found], spread[found], starts[found], sizes[found]
            if not len(left):
                break
            level[left] = step + 1
        return level


@dataclass
class Frequent:
    """The frequent words' exact counts, in order of their hashes."""

    words: np.ndarray
    counts: np.ndarray

    def exact(self, hashes: np.ndarray) -> np.ndarray:
        """The frequent words' counts, -1 for other words."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.counts[at], -1)


@dataclass
class Model:
    """The filter's parts and the frequent words as tasks see them, and the weights of the pair by frequency of the word before."""

    filter: list[Broadcast[Part]]
    blocks: int
    frequent: Broadcast[Frequent]
    total: int
    distinct: int
    weights: np.ndarray

    def frequency(self, ngrams: np.ndarray) -> np.ndarray:
        """Each n-gram's count as the filter has it: the middle of its level, 0 if it is missing. Repeated ones are looked up once."""
        ngrams, place = np.unique(ngrams, return_inverse=True)
        level, block = np.zeros(len(ngrams), np.uint8), _block(ngrams, self.blocks)
        for shared in self.filter:
            part = shared.value
            mine = np.flatnonzero((block >= part.first) & (block < part.first + len(part.sizes)))
            for at in range(0, len(mine), _PROBED_AT_ONCE):
                some = mine[at : at + _PROBED_AT_ONCE]
                level[some] = part.levels(ngrams[some], block[some])
            if getattr(shared, "_path", None):
                del part, shared._value  # or the worker would keep every part; it loads this one again from its disk
        return _MIDDLE[level[place]]

    def base(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def shares(self, hashes: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token: exact count or -1, its share of all tokens, its share behind the token before, and that one's frequency.

        The shares come from counts rounded to the filter's levels, for frequent words too.
        ``own`` is taken off every count, to judge a text by the others.
        """
        exact = self.frequent.value.exact(hashes)
        rare = np.flatnonzero(exact < 0)
        read = self.frequency(np.concatenate([pairs(hashes), hashes[rare]]))
        pair, count = read[: len(hashes)], _MIDDLE[np.searchsorted(LEVELS, exact, "right")]
        count[rare] = read[len(hashes) :]
        end = _MIDDLE[np.searchsorted(LEVELS, self.frequent.value.exact(np.array([_END])), "right")]
        before = np.maximum(np.concatenate([np.maximum(end, 1), count[:-1]]) - own, 0)
        pair = np.minimum(np.maximum(pair - own, 0), before)
        return exact, self.base(np.maximum(count - own, 0)), pair / np.maximum(before, 1), before


def _bin(frequency: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(frequency + 1).astype(np.int64), _FREQUENCY_BINS - 1)


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words from the least count on that at most ``most`` words reach."""
    magnitude = F.floor(F.log2("n") * 8)
    held, least = 0, None
    for row in counts.groupBy(magnitude.alias("m")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("m")).collect():
        held += row.words
        if held > most:
            break
        least = row.n
    return counts.filter(F.col("n") >= least) if least else counts.limit(0)


def _share_filter(entered: DataFrame) -> list[Broadcast[Part]]:
    """Broadcast the filter part by part; the driver holds one at a time."""
    context, shared, held = entered.sparkSession.sparkContext, [], []
    for row in entered.filter("bits is not null").toLocalIterator():
        if held and sum(len(r.bits) for r in held) + len(row.bits) > PART_BYTES:
            shared.append(context.broadcast(Part.of(held)))
            held = []
        held.append(row)
    return [*shared, context.broadcast(Part.of(held))] if held else shared


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Train on every row of ``docs``; returns the model and a table of all words' exact counts (word, n)."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_TEXT
    entered = cut_lineage(_enter(count_ngrams(docs), blocks))
    known = entered.filter("bits is null").select(F.col("ngram").alias("word"), "n")
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    frequent = _frequent(known, FREQUENT_WORDS).toArrow()
    keys = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    held = docs.sparkSession.sparkContext.broadcast(Frequent(keys[order], frequent["n"].to_numpy()[order]))
    model = Model(_share_filter(entered), blocks, held, total.total, total.distinct, np.zeros(_FREQUENCY_BINS))
    return replace(model, weights=_fit_weights(docs, model)), known


def _fit_weights(docs: DataFrame, model: Model) -> np.ndarray:
    """For each frequency of the word before, the weight of the pair that makes the texts likeliest."""

    def ratios(batches):
        seen = np.zeros(_FREQUENCY_BINS * _RATIO_BINS, np.int64)
        for batch in batches:
            for hashes, _ in tokens(batch.column("text")):
                _, share, pair, before = model.shares(hashes, own=1)
                ratio = np.where(pair > 0, np.clip(np.log2(np.maximum(pair, 1e-12) / share) * 2 + 32, 1, _RATIO_BINS - 1), 0)
                seen += np.bincount(_bin(before) * _RATIO_BINS + ratio.astype(np.int64), minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    seen = np.zeros(_FREQUENCY_BINS * _RATIO_BINS)
    for row in docs.select("text").mapInArrow(ratios, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
        seen[row.at] = row.n
    ratio = np.append(0, 2 ** ((np.arange(1, _RATIO_BINS) - 31.5) / 2))
    weights = np.linspace(0, 0.98, 99)
    gain = seen.reshape(_FREQUENCY_BINS, _RATIO_BINS) @ np.log(1 - weights + weights * ratio[:, None])
    return weights[gain.argmax(1)]


def score_texts(docs: DataFrame, model: Model, known: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score (both log10 probabilities).

    Null texts are empty: one end token. Each row gets a result, repeated rows
    and null ids too. With nothing to train on, every probability is 1.
    """

    @F.arrow_udf("struct<n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        columns, rare = [], [pa.array([], pa.list_(pa.int64()))]
        for hashes, ends in tokens(texts):
            begin = np.append(0, ends[:-1] + 1)
            exact, share, pair, before = model.shares(hashes)
            weight = model.weights[_bin(before)]
            likely = np.log10((1 - weight) * share + weight * pair)
            base = np.where(exact < 0, 0, np.log10(model.base(np.maximum(exact, 0))))
            add = lambda x: np.add.reduceat(x, begin)
            columns.append((ends - begin + 1, add((exact >= 0).astype(np.int64)), add(base), add(likely)))
            bounds = np.append(0, np.cumsum(add((exact < 0).astype(np.int64))))
            rare.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[exact < 0].view(np.int64))))
        merged = [np.concatenate(c) for c in zip(*columns)] or [np.zeros(0, t) for t in (np.int64, np.int64, float, float)]
        return pa.StructArray.from_arrays([*map(pa.array, merged), pa.concat_arrays(rare)], ["n_tokens", "n_known", "base", "score", "rare"])

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), score("text").alias("s"))
    scored = cut_lineage(numbered.select("doc_id", "row", "s.*"))
    size = model.total + 0.5 * (model.distinct + 1)
    counted = scored.select("row", F.explode("rare").alias("word")).join(known, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rest = counted.groupBy("row").agg(
        F.sum(F.log10((F.col("n") + 0.5) / F.lit(size))).alias("rest"), F.sum((F.col("n") > 0).cast("bigint")).alias("found")
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score",
    )
