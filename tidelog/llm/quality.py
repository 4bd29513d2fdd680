"""Document quality by a vote of the nearest labelled documents in a latent-semantic space.

A text's terms describe its form, not its topic: sequences of character
classes, word lengths, and words that return after a few words. A truncated
singular value decomposition of the labelled sample's weighted term counts
gives the latent space. The labelled vectors, bounded by the sample size, are
broadcast; each document is compared exactly with all of them, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.text import Slice, slices, word_hashes, words

#: Labelled rows per class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 32
NEIGHBOURS = 25
THRESHOLD = 0.7

_CLASS_TERMS = 1024
_LENGTH_TERMS = 24
#: A word counts as returning when it last stood this many words before, up to the next bound.
_RETURNS = (1, 2, 3, 5, 9, 17, 33)
TERMS = _CLASS_TERMS + _LENGTH_TERMS + len(_RETURNS) - 1


def _character_classes() -> np.ndarray:
    """Letters by case, digits, line ends, other space and bytes beyond ASCII are alike; marks stand for themselves."""
    kinds = np.arange(256)
    for members, kind in ((range(97, 123), 97), (range(65, 91), 65), (range(48, 58), 48), (range(128, 256), 97)):
        kinds[list(members)] = kind
    return kinds.astype(np.uint32)


_CLASSES = _character_classes()


def term_counts(part: Slice) -> np.ndarray:
    """A row of term counts for each document of the slice."""
    rows = len(part.offsets) - 1
    size = np.diff(part.offsets)
    doc = np.repeat(np.arange(rows), size)
    kinds = _CLASSES[part.data]
    code, within = kinds.copy(), np.arange(len(kinds)) - np.repeat(part.offsets[:-1], size)
    for back in (1, 2, 3):
        earlier = np.zeros_like(kinds)  # nothing stands before a document's first character
        earlier[back:] = np.where(within[back:] >= back, kinds[:-back], 0)
        code = code * np.uint32(0x01000193) + earlier
    term = (code * np.uint32(0x9E3779B1)) >> np.uint32(22)
    counts = np.bincount(doc * _CLASS_TERMS + term, minlength=rows * _CLASS_TERMS).reshape(rows, _CLASS_TERMS)

    found = words(part)
    of_word = np.repeat(np.arange(rows), np.diff(found.first))
    length = np.minimum(found.ends - found.starts, _LENGTH_TERMS) - 1
    lengths = np.bincount(of_word * _LENGTH_TERMS + length, minlength=rows * _LENGTH_TERMS).reshape(rows, _LENGTH_TERMS)

    hashes = word_hashes(found)
    returns = np.zeros((rows, len(_RETURNS) - 1), np.int64)
    for column, (low, high) in enumerate(zip(_RETURNS, _RETURNS[1:])):
        again = np.zeros(len(hashes), bool)
        for back in range(low, min(high, len(hashes))):
            again[back:] |= (hashes[back:] == hashes[:-back]) & (of_word[back:] == of_word[:-back])
        returns[:, column] = np.bincount(of_word[again], minlength=rows)
    return np.hstack([counts, lengths, returns])


@dataclass
class Model:
    """The latent space, and the labelled vectors in it with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_shares(counts) * self.weights @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among each row's nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        # A high power lets the closest decide where a cluster is tight.
        weight = np.clip(np.take_along_axis(near, best, 1), 1e-3, 1).astype(np.float64) ** 16
        return (weight * self.labels[best]).sum(1) / weight.sum(1)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of each term's share of the text, so that length plays no part and common terms don't drown the rest."""
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_space(counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS, neighbours: int = NEIGHBOURS) -> Model:
    """The latent space of a labelled sample."""
    used = (counts > 0).sum(0)
    weights = np.log((1 + len(counts)) / (1 + used)).astype(np.float32) + 1
    shares = _shares(counts) * weights
    _, axes = np.linalg.eigh((shares.T @ shares).astype(np.float64)) if len(counts) else (None, np.eye(TERMS))
    model = Model(weights, axes[:, ::-1][:, :dimensions].astype(np.float32), np.zeros((0, dimensions)), labels, neighbours)
    model.vectors = model.embed(counts)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on at most ``per_class`` labelled documents of either class, chosen by a hash of their id.

    Rows without a label or with one other than 0 and 1 are not used. Only
    term counts reach the driver, never texts.
    """
    chosen = None
    for value in (0, 1):
        of_class = labels.filter(F.col(label) == value).select("doc_id", F.col(label).cast("int").alias("label"))
        part = of_class.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)

    def count(batches):
        for batch in batches:
            for part in slices(batch.column("text")):
                counts = term_counts(part).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {"label": batch.column("label")[part.first : part.last], "counts": [row.tobytes() for row in counts]}
                )

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = sample.mapInArrow(count, "label int, counts binary").collect()
    counts = np.array([np.frombuffer(r.counts, np.int32) for r in rows]).reshape(len(rows), TERMS)
    return fit_space(counts, np.array([r.label for r in rows], np.float64))


def score_udf(docs: DataFrame, model: Model):
    """A column function: text to the quality score, 0 to 1 (null is scored as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(term_counts(part)) for part in slices(texts)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]))

    return score


def score_quality(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: doc_id, score and predicted (1 from the threshold on).

    Every row gets one result, repeated rows and null ids too; without any
    labelled row all scores are 0.5.
    """
    scored = docs.select("doc_id", score_udf(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
