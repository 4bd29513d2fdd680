"""Finding benchmark items in documents by spaced seeds.

A seed hashes the words at some positions of a short span and ignores the
others, so a passage is found although words in it were replaced. Where a
document's seed meets one of an item, the whole item is laid over the document
at that place and compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

#: Positions that each mask compares: of five words in a row, any one may differ. An item in which a fifth of the words
#: were replaced has five in a row with one of them at most, so it always shares a seed with the document.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
SIMILARITY = 0.8
#: Words of benchmark items whose seeds are broadcast at once; a larger benchmark is searched in several blocks.
BLOCK_WORDS = 200_000
#: Positions of a document that are searched at once, more if an item is longer.
PIECE_WORDS = 64


def _words(text: str) -> Column:
    return F.split(F.regexp_replace(F.lower(text), r"\A[^\p{L}\p{N}]+", ""), r"[^\p{L}\p{N}]+")


Masks = tuple[tuple[int, ...], ...]


def _seeds(words: str, at: str, masks: Masks) -> Column:
    return F.array(*[F.xxhash64(F.lit(k), *[F.get(words, F.col(at) + p) for p in mask]) for k, mask in enumerate(masks)])


def _positions(words: str, masks: Masks) -> Column:
    last = F.size(words) - len(masks[0])
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))


def _pieces(docs: DataFrame, longest: int) -> DataFrame:
    """(doc_id, begin, first, words): documents in pieces, each with its own positions, from ``begin`` on, and the words around them.

    A piece holds ``longest`` words before and behind its positions; ``first`` is the number of its first word.
    What is found in a piece waits in memory together, so this mustn't grow with the document.
    """
    step = max(longest, PIECE_WORDS)

    def piece(begin: Column) -> Column:
        first = F.greatest(begin - longest, F.lit(0))
        return F.struct(begin.alias("begin"), first.alias("first"), F.slice("words", first + 1, step + 2 * longest).alias("words"))

    begins = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1, F.lit(step)))
    return docs.select("doc_id", F.inline(F.transform(begins, piece)))


def _search(docs: DataFrame, items: DataFrame, similarity: float, masks: Masks) -> DataFrame:
    """(doc_id, item_id, start, matched, n_words) for each place where an item lies over a document well enough."""
    items = items.withColumn("n_words", F.size("item_words"))
    longest = items.agg(F.max("n_words")).first()[0] or 0
    own = items.select("item_id", "n_words", "item_words", _positions("item_words", masks).alias("item_at"))
    seeds = own.select("item_id", "n_words", "item_at", F.explode(_seeds("item_words", "item_at", masks)).alias("seed")).distinct()
    # Positions count from the piece's first word here.
    begin, last = F.col("begin") - F.col("first"), F.size("words") - len(masks[0])
    last = F.least(last, begin + max(longest, PIECE_WORDS) - 1)
    placed = _pieces(docs, longest).select("doc_id", "first", "words", F.explode(F.when(last >= begin, F.sequence(begin, last))).alias("at"))
    placed = placed.select("doc_id", "first", "words", "at", F.explode(_seeds("words", "at", masks)).alias("seed"))
    # Only the words under the item are carried on.
    start = F.col("at") - F.col("item_at")
    over = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n_words"))
    laid = placed.join(F.broadcast(seeds), "seed").select("doc_id", "item_id", "n_words", (F.col("first") + start).alias("start"), over.alias("over"))
    shift = F.greatest(-F.col("start"), F.lit(0))
    equal = F.filter("item_words", lambda word, k: F.get("over", k - shift) == word)
    matched = laid.join(F.broadcast(items), ["item_id", "n_words"]).select("doc_id", "item_id", "start", F.size(equal).alias("matched"), "n_words")
    return matched.filter(F.col("matched") >= similarity * F.col("n_words"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document and item found in it: doc_id, item_id, start (word number from 0), matched and n_words.

    The best place of each item is given, the first of equal ones. Letters'
    case, marks and white space don't count. Items and documents without words,
    null texts too, match nothing; items of fewer than five words only match
    as they are. Repeated rows and rows without an id give one result for each id.
    """
    worded = cut_lineage(benchmark.select("item_id", F.array_remove(_words("text"), "").alias("item_words")).filter("size(item_words) > 0"))
    texts = docs.select("doc_id", _words("text").alias("words"))
    total = worded.agg(F.sum(F.size("item_words"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    size, whole = F.size("item_words"), len(MASKS[0])
    of_block = F.pmod(F.xxhash64("item_id", "item_words"), F.lit(blocks))
    searches = [_search(texts, worded.filter((size >= whole) & (of_block == k)), similarity, MASKS) for k in range(blocks)]
    for n in sorted(r.n for r in worded.filter(size < whole).select(size.alias("n")).distinct().collect()):
        searches.append(_search(texts, worded.filter(size == n), similarity, (tuple(range(n)),)))
    found = reduce(DataFrame.union, searches)
    best = F.max_by(F.struct("start", "matched", "n_words"), F.struct("matched", -F.col("start"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
