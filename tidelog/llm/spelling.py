"""Grouping spelling variants: words one edit apart, led back to the commonest form.

Two words one edit apart share their first or their last half. So each word
joins the words of like length that share a half with it, and tasks scan such
lists in sorted order. Neighbours in a sorted list share a prefix; the banded
row of the edit matrix for that prefix is computed once and reused for all
words behind it. A range of the list whose shared prefix is more than one edit
away from a word is skipped whole. All words of a block advance together, one
letter at a time, so that a step is a few array operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a near one that occurs this many times as often.
DOMINANCE = 10

_LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BLOCK_ROWS = 200_000
#: Distinct words that a task counts before it hands them on, and words that advance together.
_COUNTED, _TOGETHER = 500_000, 20_000


def lower_ascii(text: str) -> str:
    """A-Z in lower case, everything else as it is."""
    return text.encode().translate(_LOWER).decode()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of Latin letters occurs in all texts, A-Z lower-cased: word and n. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                text = lower_ascii(text.as_py() or "")
                # A very long text's words are never all held at once.
                found.update(_LETTERS.findall(text) if len(text) < 1 << 20 else (m[0] for m in _LETTERS.finditer(text)))
                if len(found) > _COUNTED:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _lists(words: DataFrame, min_length: int) -> DataFrame:
    """Each word in the lists where its near words are: (size, backwards, half), and the rest of the word.

    A list of ``size`` compares words of that length with one another and with
    those one letter longer. Backwards lists hold reversed words.
    """

    def entry(size: Column, backwards: bool) -> Column:
        half = F.floor(size / 2) if not backwards else size - F.floor(size / 2)
        text = F.reverse("word") if backwards else F.col("word")
        return F.struct(size.alias("size"), F.lit(backwards).alias("backwards"), F.substr(text, F.lit(1), half).alias("half"), F.substr(text, half + 1).alias("rest"))

    length = F.length("word")
    entries = F.array(*[entry(length - shorter, backwards) for shorter in (0, 1) for backwards in (False, True)])
    return words.select("n", F.inline(entries)).filter(F.col("size") >= min_length)


def near_in_lists(lists: np.ndarray, letters: np.ndarray, length: np.ndarray, short: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart: each row of ``short``, and a row of its list.

    Rows are sorted by list number and letters; ``letters`` has a row of code
    points per word, with two zeros or more behind each.
    """
    rows, width = letters.shape
    # How many letters each row shares with the one before it; -1 where a list begins.
    differ = letters[1:] != letters[:-1]
    shared = np.where(lists[1:] == lists[:-1], np.argmax(differ, axis=1), -1)
    shared = np.concatenate([[-1], shared, [-1]])
    list_starts = np.flatnonzero(shared < 0)
    for at in range(0, len(short), _TOGETHER):
        word = short[at : at + _TOGETHER]
        where = np.searchsorted(list_starts, word, "right")
        low, high = list_starts[where - 1], list_starts[where]
        # The edit matrix near its diagonal: a prefix of the list's words against the word's prefixes one shorter, equal and one longer.
        before, same, behind = np.full(len(word), 2, np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        for depth in range(width - 1):
            # Ranges of rows that share one letter more.
            starts = np.flatnonzero(shared <= depth)
            first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
            parts = last - first
            parent = np.repeat(np.arange(len(word)), parts)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(parts) - parts, parts) + first[parent]
            low, high, word = starts[child], starts[child + 1], word[parent]
            before, same, behind = before[parent], same[parent], behind[parent]
            letter = letters[low, depth]

            ended = letter == 0
            over = length[word] - depth
            distance = np.select([over == -1, over == 0, over == 1], [before, same, behind], 2)
            found = ended & (distance == 1)
            yield word[found], low[found]

            other = [(letter != letters[word, np.maximum(depth + k, 0)]).astype(np.int8) for k in (-1, 0, 1)]
            if depth == 0:
                other[0][:] = 2
            shorter = np.minimum(before + other[0], same + 1)
            equal = np.minimum(np.minimum(same + other[1], behind + 1), shorter + 1)
            longer = np.minimum(behind + other[2], equal + 1)
            near = ~ended & (np.minimum(np.minimum(shorter, equal), longer) <= 1)
            word, low, high = word[near], low[near], high[near]
            before, same, behind = (np.minimum(x[near], 2) for x in (shorter, equal, longer))
            if not len(word):
                break


def _pairs(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Both directions of each pair of near words in whole sorted lists."""
    size, backwards = block["size"].to_numpy(), block["backwards"].to_numpy()
    half, rest = block["half"].combine_chunks(), block["rest"].combine_chunks()
    length = pc.utf8_length(rest).to_numpy()
    width = int(length.max()) + 2
    letters = np.array(rest.to_pylist(), f"<U{width}").view(np.uint32).reshape(len(rest), width)
    code = half.dictionary_encode().indices.to_numpy()
    starts = np.ones(len(rest), bool)
    starts[1:] = (size[1:] != size[:-1]) | (backwards[1:] != backwards[:-1]) | (code[1:] != code[:-1])
    is_short = pc.utf8_length(half).to_numpy() + length == size
    text = pc.binary_join_element_wise(half, rest, "")
    n = block["n"].combine_chunks()
    for a, b in near_in_lists(np.cumsum(starts), letters, length, np.flatnonzero(is_short)):
        # A letter inserted right behind the first half is found from both ends: count it once.
        twice = backwards[a] & (length[b] > length[a]) & (letters[b, 1:] == letters[a, :-1]).all(axis=1)
        # Two words of one length find each other.
        once = ~twice & ((length[b] > length[a]) | (a < b))
        a, b = a[once], b[once]
        for one, two in ((a, b), (b, a)):
            if len(one):
                yield pa.RecordBatch.from_arrays([text.take(pa.array(one)), pa.array(backwards[one]), text.take(pa.array(two)), n.take(pa.array(two))], ["word", "backwards", "near", "near_n"])


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every pair of distinct words exactly one inserted, deleted or replaced letter apart, in both directions: word, near and near_n.

    Tasks scan whole lists, in blocks of ``block_rows`` or more.
    """
    keys = ["size", "backwards", "half"]
    lists = _lists(words, min_length).repartition(*keys).sortWithinPartitions(*keys, "rest")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < block_rows:
                continue
            # The last list may go on in the next batch.
            block = pa.Table.from_batches(waiting)
            last = [block[k][-1] for k in keys]
            going_on = pc.and_(pc.and_(pc.equal(block["size"], last[0]), pc.equal(block["backwards"], last[1])), pc.equal(block["half"], last[2]))
            whole = block.num_rows - pc.sum(going_on).as_py()
            if whole:
                yield from _pairs(block.slice(0, whole))
                waiting = block.slice(whole).to_batches()
        if waiting and sum(b.num_rows for b in waiting):
            yield from _pairs(pa.Table.from_batches(waiting))

    found = lists.mapInArrow(scan, "word string, backwards boolean, near string, near_n long")
    turned = [F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return found.select(*turned, "near_n")


def _roots(forms: DataFrame, most: int, dominance: int) -> DataFrame:
    """The last form that each word's forms lead to: word and root. Forms grow in count, so chains are short."""
    longest = max(1, math.ceil(math.log(max(most, 2), dominance)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Per word of the corpus: word, form, root, n (occurrences), n_near (words one edit apart) and form_n.

    Words of fewer letters or occurrences than asked for are left out, also as
    near words. ``form`` is the commonest near word, the first in code-point
    order among equals, if it occurs ``dominance`` times as often; ``root`` is
    where forms of forms lead, or the word itself. Without any such word the
    result is empty. Repeated rows count as often as they stand there.
    """
    if dominance < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = cut_lineage(word_counts(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best)
    counted = words.join(near, "word", "left")
    leads = -F.col("best.less") >= dominance * F.col("n")
    formed = cut_lineage(
        counted.select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        )
    )
    most = formed.agg(F.max("form_n")).first()[0]
    roots = _roots(formed.filter("form is not null"), most or 0, dominance)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
