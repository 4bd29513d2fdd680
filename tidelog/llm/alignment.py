"""Aligning the tokens of two tokenizers, and counting which of their tokens belong together.

Both tokenizers cut the same bytes. Places where both end a token part a text
into groups; tokens whose bytes overlap are linked. How many documents link a
pair of ids is counted over the whole corpus: a first pass gathers the distinct
pairs and hashes them perfectly, then every task counts in a dense vector that
has a place for each pair, and the vectors are summed in a tree. A second pass
aligns the documents again and looks their pairs up.

Neither tokenizer joins what stands before and behind the white space that
begins a word. So each task aligns a word once, all new words of a batch
together, and a document is the sum of its words.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm import perfect_hash
from tidelog.llm.text import mix, slices
from tidelog.llm.tokens import ids_of
from tidelog.session import cut_lineage, new_work_dir

#: Pairs of a part of the counts, on average. Tasks hold one part at a time.
PART_PAIRS = 1 << 22
#: Words that a task keeps, at most; it then starts anew.
CACHED_WORDS = 200_000
#: Places of a count vector that are summed together, and vectors summed at a time.
_STRETCH, _FAN_IN = 1 << 16, 32

#: White space as byte-level tokenizers see it, and where a word begins: a carriage return may be joined to what stands before it.
_SPACE = r"\t-\r \x85\xa0  -     　"
_WORD = re.compile(f"[{_SPACE}]+[^{_SPACE}]*(?:\r[{_SPACE}]*[^{_SPACE}]*)*")
_ENDS_BLANK = re.compile(f"[{_SPACE}]\\Z")
_LONG_TEXT = 1 << 20
#: New words encoded as one text.
_TOGETHER = 1000


def first_tokens(vocabulary: str) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, by id."""
    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(k, b"") for k in range(max(ranks) + 1)]


class Tokenizers:
    """A byte-level tokenizer (its files' path without suffix) and a sentencepiece model, with every token's bytes."""

    def __init__(self, first: str, second: str):
        self.first = ids_of(first).plain
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        self.first_bytes = first_tokens(first)
        ids = range(self.second.get_piece_size())
        pieces = self.second.id_to_piece(list(ids))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(ids, pieces)]
        apart = re.compile(f"[ \r]*[^{_SPACE}]*\r*|[{_SPACE}]")
        if not all(apart.fullmatch(p.decode()) for k, p in enumerate(self.second_bytes) if not self.second.is_byte(k)):
            raise ValueError("the second tokenizer joins what stands before white space to it")
        self.space = self.second.piece_to_id("▁")

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Both tokenizers' ids of a text that begins with white space, or None where their bytes differ from the text's."""
        first = np.frombuffer(self.first(text), np.uint32).tolist()
        # This tokenizer puts a space before a text: take one off, or else its token.
        second = [self.space] if text == " " else self.second.encode(text[1:]) if text[0] == " " else self.second.encode(text)[1:]
        same = b"".join([self.first_bytes[k] for k in first]) == b"".join([self.second_bytes[k] for k in second]) == text.encode()
        return (first, second) if same else None


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches, about a megabyte of text at a time, so that few words are new at once."""
    for batch in batches:
        for part in slices(batch.column("text")):
            yield batch.slice(part.first, part.last - part.first)


class _Numbers(dict):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches, given where each ends."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return np.diff(total[np.concatenate([[0], ends])], axis=0)


class Aligner:
    """Words aligned so far, by number: what they add to a document, and their pairs of linked ids.

    ``totals`` has a row per word: tokens of either tokenizer, groups, links,
    and 1 if a token's bytes differ from the text's.
    """

    def __init__(self, tokenizers: Tokenizers, with_groups: bool = False):
        self.tokenizers, self.with_groups = tokenizers, with_groups
        self.first_size, self.second_size = (np.array([len(b) for b in x]) for x in (tokenizers.first_bytes, tokenizers.second_bytes))
        if with_groups:
            sides = ((self.first_size, ","), (self.first_size, "|"), (self.second_size, ","), (self.second_size, ";"))
            self.written = np.array([f"{k}{mark}" for size, mark in sides for k in range(len(size))], object)
            self.written_size = np.array([len(x) for x in self.written])
        self.clear()

    def clear(self) -> None:
        self.numbers, self.done = _Numbers(), 0
        self.totals, self.pairs, self.ends = np.zeros((0, 5), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.groups: list[str] = []

    def words(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's words, with a space before the text. Null and empty texts have none."""
        found = []
        for text in texts:
            if text and len(text) > _LONG_TEXT:
                parts = (m[0] for m in _WORD.finditer(" " + text))
            else:
                parts = _WORD.findall(" " + text) if text else ()
            found.append(np.fromiter(map(self.numbers.__getitem__, parts), np.int64))
        self._align(list(self.numbers)[self.done :])
        return found

    def _align(self, words: list[str]) -> None:
        """Align new words, laid one after another."""
        if not words:
            return
        self.done += len(words)
        first, second, kept = [], [], []
        for at in range(0, len(words), _TOGETHER):
            block = words[at : at + _TOGETHER]
            # Words that end with white space, as texts may, would be joined to the next.
            apart = [block] if not any(_ENDS_BLANK.search(w) for w in block) else []
            encoded = [self.tokenizers.encode("".join(b)) for b in apart]
            if not apart or encoded[0] is None:
                apart = [[w] for w in block]
                encoded = [self.tokenizers.encode(w) for w in block]
            for part, ids in zip(apart, encoded):
                if ids:
                    first += ids[0]
                    second += ids[1]
                kept += [ids is not None] * len(part)
        kept = np.array(kept)
        a, b = np.array(first, np.int64), np.array(second, np.int64)
        a_end, b_end = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        word_end = np.cumsum(np.array([len(w.encode()) for w in words])[kept])
        # Each stretch between neighbouring ends belongs to one token of either side: a link.
        ends = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        again = ends[1:] == ends[:-1]
        common, cuts = ends[1:][again], ends[np.concatenate([[True], ~again])] if len(ends) else ends
        pairs = (a[np.searchsorted(a_end, cuts)] << 32) | b[np.searchsorted(b_end, cuts)]

        totals = np.zeros((len(words), 5), np.int64)
        totals[~kept, 4] = 1
        for column, ends in enumerate((a_end, b_end, common, cuts)):
            totals[kept, column] = np.diff(np.searchsorted(ends, word_end, "right"), prepend=0)
        self.ends = np.concatenate([self.ends, len(self.pairs) + np.cumsum(totals[:, 3])])
        self.totals, self.pairs = np.concatenate([self.totals, totals]), np.concatenate([self.pairs, pairs])
        if self.with_groups:
            self.groups += self._written(a, b, a_end, b_end, common, totals)

    def _written(self, a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, common: np.ndarray, totals: np.ndarray) -> list[str]:
        """Each word's groups as text, such as ``17,4|9;5|3,8;``."""
        a_last, b_last = np.isin(a_end, common), np.isin(b_end, common)
        marked = np.concatenate([a + a_last * len(self.first_size), b + b_last * len(self.second_size) + 2 * len(self.first_size)])
        group = np.concatenate([2 * np.searchsorted(common, a_end), 2 * np.searchsorted(common, b_end) + 1])
        marked = marked[np.argsort(group, kind="stable")]
        text = "".join(self.written[marked].tolist())
        ends = np.cumsum(_sums(self.written_size[marked], np.cumsum(totals[:, 0] + totals[:, 1]))).tolist()
        return [text[i:j] for i, j in zip([0, *ends], ends)]

    def pairs_of(self, words: np.ndarray) -> np.ndarray:
        """Where the pairs of some words stand in ``pairs``."""
        size = self.totals[words, 3]
        return np.repeat(self.ends[words] - np.cumsum(size), size) + np.arange(size.sum())


@dataclass
class PairCounts:
    """How many documents link each pair, in parts by a hash of the pair, and each first id's highest count."""

    parts: list[Broadcast]
    highest: Broadcast

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The pairs' counts; 0 for a pair that was not counted."""
        counts, part = np.zeros(len(pairs), np.int64), _part(pairs, len(self.parts))
        for k, shared in enumerate(self.parts):
            own = np.flatnonzero(part == k)
            hashed, keys, counted = shared.value
            number = hashed.numbers(pairs[own])
            counts[own] = np.where((number >= 0) & (keys[number] == pairs[own]), counted[number], 0) if len(keys) else 0
            if len(self.parts) > 1:
                vars(shared).pop("_value", None)  # memory for one part at a time; it is read from the worker's disk again
        return counts


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) >> np.uint64(32)).astype(np.int64) % parts


def _linked_pairs(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The distinct pairs of linked ids of each document, written to the shared work folder."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Tokenizers(first, second))
        for batch in _parts(batches):
            if len(aligner.numbers) > CACHED_WORDS:
                aligner.clear()
            found = []
            for words in map(np.unique, aligner.words(batch.column("text").to_pylist())):
                whole = not aligner.totals[words, 4].any()
                found.append(np.unique(aligner.pairs[aligner.pairs_of(words)]) if whole else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*found, np.zeros(0, np.int64)]))], ["pairs"])

    path = new_work_dir(docs.sparkSession, "pairs")
    docs.select("text").mapInArrow(link, "pairs array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _distinct(linked: DataFrame) -> DataFrame:
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            found = np.union1d(found, batch.column("pairs").flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(found)], ["pair"])

    return linked.mapInArrow(gather, "pair long").distinct()


def _summed(vectors: DataFrame, tasks: int) -> DataFrame:
    """Vectors of (task, stretch, counts) summed over all tasks, a bounded number at a time."""

    def add(key: tuple, group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in group["counts"])
        return pa.table({"task": [key[1].as_py()], "stretch": [key[0].as_py()], "counts": [total.tobytes()]})

    for _ in range(max(1, math.ceil(math.log(max(tasks, 2), _FAN_IN)))):
        grouped = vectors.groupBy("stretch", F.floor(F.col("task") / _FAN_IN).alias("above"))
        vectors = grouped.applyInArrow(add, "task long, stretch long, counts binary")
    return vectors.select("stretch", "counts")


def count_pairs(docs: DataFrame, first: str, second: str, part_pairs: int = PART_PAIRS) -> PairCounts:
    """For each pair of ids, how many documents link it."""
    context = docs.sparkSession.sparkContext
    linked = _linked_pairs(docs, first, second)
    pairs = cut_lineage(_distinct(linked))
    parts = max(1, -(-pairs.count() // part_pairs))

    def hash_part(key: tuple, group: pa.Table) -> pa.Table:
        keys = group["pair"].to_numpy()
        hashed = perfect_hash.build(keys)
        ordered = np.empty_like(keys)
        ordered[hashed.numbers(keys)] = keys
        fields = [hashed.words, hashed.starts, hashed.before, ordered]
        return pa.table({"part": [key[0].as_py()], "fields": [[f.tobytes() for f in fields]]})

    def with_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_part(batch["pair"].to_numpy(), parts)), batch["pair"]], ["part", "pair"])

    hashes = cut_lineage(pairs.mapInArrow(with_part, "part long, pair long").groupBy("part").applyInArrow(hash_part, "part long, fields array<binary>"))

    def read_hash(words: bytes, starts: bytes, before: bytes) -> perfect_hash.PerfectHash:
        return perfect_hash.PerfectHash(np.frombuffer(words, np.uint64), np.frombuffer(starts, np.int64), np.frombuffer(before, np.int64))

    small = {r.part: (read_hash(*r.fields), r.size) for r in hashes.selectExpr("part", "slice(fields, 1, 3) as fields", "length(fields[3]) div 8 as size").toLocalIterator()}
    none = (perfect_hash.build(np.zeros(0, np.int64)), 0)
    of_part = [small.get(k, none) for k in range(parts)]
    # Every part begins with a stretch of its own.
    begins = np.cumsum([0, *[-(-size // _STRETCH) * _STRETCH for _, size in of_part]])
    shared = context.broadcast([hashed for hashed, _ in of_part])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counts = np.zeros(begins[-1], np.int64)
        for batch in batches:
            found = batch.column("pairs").flatten().to_numpy()
            part = _part(found, parts)
            for k, hashed in enumerate(shared.value):
                numbers = hashed.numbers(found[part == k])
                counts[begins[k] : begins[k + 1]] += np.bincount(numbers, minlength=begins[k + 1] - begins[k])
        task = TaskContext.get().partitionId()
        for stretch in np.flatnonzero(counts.reshape(-1, _STRETCH).any(axis=1)):
            vector = counts[stretch * _STRETCH : (stretch + 1) * _STRETCH]
            yield pa.RecordBatch.from_pydict({"task": [task], "stretch": [stretch], "counts": [vector.tobytes()]})

    vectors = linked.mapInArrow(count, "task long, stretch long, counts binary")
    summed = cut_lineage(_summed(vectors, linked.rdd.getNumPartitions()))

    broadcasts, highest = [], np.zeros(len(first_tokens(first)), np.int64)
    for k, (hashed, size) in enumerate(of_part):
        counted = np.zeros(begins[k + 1] - begins[k], np.int64)
        for row in summed.filter(F.col("stretch").between(int(begins[k]) // _STRETCH, int(begins[k + 1]) // _STRETCH - 1)).toLocalIterator():
            at = row.stretch * _STRETCH - begins[k]
            counted[at : at + _STRETCH] = np.frombuffer(row.counts, np.int64)
        stored = hashes.filter(F.col("part") == k).selectExpr("fields[3] as keys").first()
        keys = np.frombuffer(stored.keys, np.int64) if stored else np.zeros(0, np.int64)
        np.maximum.at(highest, keys >> 32, counted[:size])
        broadcasts.append(context.broadcast((hashed, keys, counted[:size])))
    return PairCounts(broadcasts, context.broadcast(highest))


def align_tokens(docs: DataFrame, first: str, second: str, part_pairs: int = PART_PAIRS) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``first`` is the path of a byte-level tokenizer's files without suffix,
    ``second`` a sentencepiece model. Both see the text behind a space, control tokens as plain text.
    ``count_sum`` adds up, over all links, how many documents link their pair
    of ids; ``n_best`` counts the links whose pair is the commonest of its first
    id, ties included. The checksum is that of the groups' ids, such as
    ``17,4|9;5|3,8``. Null and empty texts, and those whose tokens don't give
    their bytes, have zeros and an empty checksum, and count nothing. Repeated
    rows count as documents of their own.
    """
    counts = count_pairs(docs, first, second, part_pairs)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Tokenizers(first, second), with_groups=True)
        gains = np.zeros((0, 2), np.int64)
        for batch in _parts(batches):
            if len(aligner.numbers) > CACHED_WORDS:
                aligner.clear()
                gains = gains[:0]
            documents = aligner.words(batch.column("text").to_pylist())
            new = aligner.pairs[aligner.ends[len(gains) - 1] if len(gains) else 0 :]
            found = counts.look_up(new)
            gained = np.stack([found == counts.highest.value[new >> 32], found], axis=1)
            gains = np.concatenate([gains, _sums(gained, aligner.ends[len(gains) :] - (len(aligner.pairs) - len(new)))])

            ends = np.cumsum([len(words) for words in documents], dtype=np.int64)
            joined = np.concatenate([*documents, np.zeros(0, np.int64)])
            sums = _sums(np.hstack([aligner.totals[joined], gains[joined]]), ends)
            sums[sums[:, 4] > 0] = 0
            checksums = []
            for words, n in zip(documents, sums[:, 0]):
                checksum = hashlib.sha256()
                for at in range(0, len(words), _LONG_TEXT):
                    part = "".join([aligner.groups[w] for w in words[at : at + _LONG_TEXT].tolist()])
                    checksum.update((part[:-1] if at + _LONG_TEXT >= len(words) else part).encode())
                checksums.append(checksum.hexdigest() if n else "")
            values = [pa.array(sums[:, k]) for k in (0, 1, 2, 3, 5, 6)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values, pa.array(checksums, pa.string())], ["doc_id", *columns, "groups_sha256"])

    numbers = ", ".join(f"{c} long" for c in columns)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, f"doc_id long, {numbers}, groups_sha256 string")
