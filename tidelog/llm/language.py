"""Language identification by cross-parsing with suffix automata.

A suffix automaton of each language's sample text knows every substring of
it. Parsing a text with one takes the longest match as a phrase, again and
again; the text's own language needs the fewest phrases. Texts are parsed in
blocks of fixed length, all blocks of a batch side by side, so that each step
along the automaton is one array operation. A phrase ends with its block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.text import slices

#: Letters of sample text per language, and of each document in it, at most.
SAMPLE_LETTERS = 60_000
DOCUMENT_LETTERS = 1_000
BLOCK = 256
SLICE_BYTES = 1 << 22
UNKNOWN = "und"

_GAP = 0  # any run of other characters than letters


@dataclass
class Model:
    """Each code point's symbol, and an automaton for each language (see ``_steps``)."""

    languages: list[str]
    symbols: np.ndarray
    automata: list[np.ndarray]


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (letter := chr(point)).isalpha():
            low = letter.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def _joined(symbols: np.ndarray) -> np.ndarray:
    """Only letters, with one gap after each word."""
    kept = symbols > 0
    kept[1:] |= symbols[:-1] > 0
    return symbols[kept]


def suffix_automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts all substrings of ``symbols`` (numbers below ``width``)."""
    edges: list[dict[int, int]] = [{}]
    link, longest = [-1], [0]
    last = 0
    for symbol in symbols.tolist():
        state = len(edges)
        edges.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if longest[target] != longest[at] + 1:
                # The target also stands for longer strings with fewer ends; part them.
                twin = len(edges)
                edges.append(dict(edges[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = twin
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = twin
                    at = link[at]
                target = twin
            link[state] = target
        last = state
    table = np.full((len(edges), width), -1, np.int32)
    for state, out in enumerate(edges):
        table[state, list(out)] = list(out.values())
    return table


def _steps(automaton: np.ndarray) -> np.ndarray:
    """The transitions as positions in one flat table; where there is none, the first state of the next phrase, inverted.

    A state before all others stands between phrases: any symbol begins one
    there. One that the whole sample lacks is a phrase and leads back to it.
    """
    table = np.vstack([np.full(automaton.shape[1], -1), np.where(automaton < 0, -1, automaton + 1)]) * automaton.shape[1]
    return np.where(table < 0, ~np.maximum(table[1], 0), table).astype(np.int32).ravel()


def phrases(blocks: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many phrases each block (a column, longest first) needs. A symbol that the automaton lacks is a phrase."""
    state, count = np.zeros(blocks.shape[1], np.int32), np.zeros(blocks.shape[1], np.int32)
    longer = np.searchsorted(-lengths, -np.arange(len(blocks)), "left")
    for row, n in zip(blocks, longer):
        after = steps.take(state[:n] + row[:n])
        ended = after >> 31
        count[:n] -= ended
        np.bitwise_xor(after, ended, out=state[:n])
    return count


def fit_texts(texts: dict[str, list[bytes]], letters: int = SAMPLE_LETTERS) -> Model:
    """Automata of the given sample texts by language."""
    samples = {lang: np.concatenate([_joined(_letters()[_points(t)]) for t in own])[:letters] for lang, own in sorted(texts.items())}
    alphabet = np.unique(np.concatenate([np.array([_GAP], np.uint32), *samples.values()]))
    symbol = np.where(_letters() > 0, len(alphabet), _GAP).astype(np.uint16)  # one more for letters that no sample has
    known = np.isin(_letters(), alphabet[1:])
    symbol[known] = np.searchsorted(alphabet, _letters()[known])
    automata = [_steps(suffix_automaton(np.searchsorted(alphabet, s), len(alphabet) + 1)) for s in samples.values()]
    return Model(list(samples), symbol, automata)


def fit(docs: DataFrame, label: str = "lang", letters: int = SAMPLE_LETTERS, per_document: int = DOCUMENT_LETTERS) -> Model:
    """Fit on a bounded sample: for each language, documents in the order of a hash of their id, up to ``letters``.

    Rows with a null label, id or text are not used.
    """
    known = docs.filter(F.col(label).isNotNull() & (F.length("text") > 0)).select("doc_id", F.col(label).alias("label"))
    enough = 2 * letters // per_document
    order = F.xxhash64("doc_id")
    sizes = known.groupBy("label").count()
    # A share of each language that surely holds enough rows is ranked, not all of them.
    share = order.cast("double") / 2.0**64 + 0.5 <= 4.0 * enough / F.col("count")
    # Each text gives a stretch from a place that its id decides, not always its opening.
    at = F.pmod(F.xxhash64(F.lit("place"), "doc_id"), F.greatest(F.length("text") - 2 * per_document, F.lit(0)) + 1).cast("int") + 1
    first = F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id"))
    chosen = known.join(F.broadcast(sizes), "label").filter(share).withColumn("place", first).filter(F.col("place") <= enough)
    sample = docs.select("doc_id", F.substr("text", at, F.lit(2 * per_document)).alias("text")).join(F.broadcast(chosen), "doc_id")
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample.select("label", "place", "text").collect()):
        texts.setdefault(row.label, []).append(row.text.encode())
    return fit_texts(texts, letters)


def predict(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """Each text's language and how clearly it won: 0 for a tie, nearing 1 when all others need many more phrases."""
    found, scores = [], []
    for part in slices(texts, SLICE_BYTES):
        own = [_joined(model.symbols[_points(part.data[a:b].tobytes())]) for a, b in zip(part.offsets, part.offsets[1:])]
        size = np.array([len(s) for s in own])
        joined = np.concatenate(own)

        each = -(-size // BLOCK)
        doc = np.repeat(np.arange(len(size)), each)
        within = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)
        length = np.minimum(size[doc] - within * BLOCK, BLOCK)
        order = np.argsort(-length, kind="stable")
        # Every text's blocks as the columns of one array.
        padded = np.zeros(len(doc) * BLOCK, np.int32)
        padded[np.arange(len(joined)) + np.repeat((np.cumsum(each) - each) * BLOCK - (np.cumsum(size) - size), size)] = joined
        blocks = np.ascontiguousarray(padded.reshape(-1, BLOCK)[order].T)
        needed = [np.bincount(doc[order], phrases(blocks, length[order], a), len(size)) for a in model.automata]
        if not needed:
            found += [UNKNOWN] * len(size)
            scores.append(np.zeros(len(size)))
            continue
        lettered, ranked = size > 0, np.sort(needed, axis=0)
        won = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(needed) > 1 else np.ones(len(size))
        scores.append(np.where(lettered, won, 0.0))
        found += [model.languages[b] if ok else UNKNOWN for b, ok in zip(np.argmin(needed, axis=0), lettered)]
    return found, np.concatenate(scores or [np.zeros(0)])


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1).

    A null text, one without a letter, or any text when no language was
    learned gives ``und`` with score 0. Equal phrase counts go to the
    language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = predict(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.select("doc_id", identify("text").alias("found")).select("doc_id", "found.*")
