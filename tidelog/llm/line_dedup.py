"""Removing passages that stood in the corpus before, by windows of three consecutive lines.

A line that holds several sentences, as a paragraph does, is cut at their ends,
and each sentence counts as a line. Each window of three lines with text is
hashed. Of equal windows anywhere in the corpus the first in the order of
documents stays, and the lines that later ones cover are removed. Every line
that goes has an equal line, in an equal window, further ahead, so one copy of
each passage is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

WINDOW_LINES = 3
#: Documents that are sampled for common windows, and tasks that share each of these.
SAMPLED = 5000
COMMON_PARTS = 256

#: Places behind a line end or a sentence's end. A single letter before the stop, as in initials, ends no sentence.
_ENDS = (
    r"(?<=[\n \u3002\uFF01\uFF1F])(?:(?<=\n)"
    r"|(?<=[.!?\u2026\u061F\u0964)\]\"'\u201D\u2019\u00BB ] )(?=\S)(?<=[^\s.]{2}[.!?\u2026\u061F\u0964]{1,3}[)\]\"'\u201D\u2019\u00BB]{0,1} {1,2})"
    r"|(?<=[\u3002\uFF01\uFF1F])(?![\s\p{Pe}\p{Pf}\u3002\uFF01\uFF1F]))"
)


def _lines(text: str = "_text") -> Column:
    """Lines and sentences, each with the line end or the spaces behind it."""
    return F.split(F.col(text), _ENDS)


def _joined(runs: Column, lines: Column) -> Column:
    """The text of the runs of lines to keep. Where a line end was among what is removed between two, one stays."""

    def part(run: Column, nth: Column) -> Column:
        after = F.get(runs, nth + 1)
        end = run.start + run.length
        text = F.array_join(F.slice(lines, run.start + 1, run.length), "")
        removed = F.array_join(F.slice(lines, end + 1, after.start - end), "")
        bare = F.regexp_replace(text, r"(?:\n| +)\z", "")
        broken = F.contains(removed, F.lit("\n")) & ~F.endswith(text, F.lit("\n"))
        last = after.start >= F.size(lines)
        return F.when(after.isNull(), text).when(last, bare).when(broken, F.concat(bare, F.lit("\n"))).otherwise(text)

    return F.array_join(F.transform(runs, part), "")


def line_windows(texts: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Per window: _id, _own, first and last (line numbers from 0) and two hashes of its lines without outer space.

    Blank lines are passed over. Texts with fewer lines have no window.
    """
    numbered = F.transform(_lines(), lambda line, at: F.struct(at.alias("at"), F.btrim(line, F.lit(" \n")).alias("line")))
    filled = texts.select("_id", "_own", F.filter(numbered, lambda x: x.line != "").alias("filled"))

    def window(nth: Column) -> Column:
        own = [F.get("filled", nth + k) for k in range(lines)]
        hashed = [x.line for x in own]
        h1, h2 = F.xxhash64(*hashed), F.xxhash64(F.lit(lines), *hashed)
        return F.struct(own[0]["at"].alias("first"), own[-1]["at"].alias("last"), h1.alias("h1"), h2.alias("h2"))

    # Only the windows leave the row, not a copy of its lines with each.
    windows = F.when(F.size("filled") >= lines, F.transform(F.sequence(F.lit(0), F.size("filled") - lines), window))
    return filled.select("_id", "_own", F.inline_outer(windows)).filter("h1 is not null")


def common_windows(texts: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Windows that stand in about one of a hundred documents or more, by a sample: h1 and h2.

    The sample decides only how the work is dealt out. It has about as many
    documents at any size, which bounds the result.
    """
    share = min(1.0, SAMPLED / max(texts.count(), 1))
    found = line_windows(texts.sample(share, seed=42), lines).groupBy("h1", "h2").count()
    return cut_lineage(found.filter(F.col("count") >= SAMPLED // 100).select("h1", "h2"))


def later_windows(texts: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """Every window that also stands further ahead in the corpus.

    Equal windows meet in one task, which ranks them. Those of a very common
    one are first ranked in many tasks, and then the leaders among one another.
    """
    common = common_windows(texts, lines).withColumn("common", F.lit(True))
    windows = line_windows(texts, lines).join(F.broadcast(common), ["h1", "h2"], "left")
    part = F.when(F.col("common"), F.pmod(F.xxhash64("_id", "_own"), F.lit(COMMON_PARTS)))
    ranked = windows.withColumn("part", part).withColumn("nth", F.rank().over(Window.partitionBy("h1", "h2", "part").orderBy("_id", "_own", "first")))
    kept = cut_lineage(ranked.filter((F.col("nth") > 1) | F.col("common")).drop("part"))
    place = F.struct("_id", "_own", "first")
    leaders = kept.filter("common and nth = 1").groupBy("h1", "h2").agg(F.min(place).alias("original"))
    return kept.join(F.broadcast(leaders), ["h1", "h2"], "left").filter((F.col("nth") > 1) | ~place.eqNullSafe(F.col("original")))


def kept_gaps(later: DataFrame) -> DataFrame:
    """Per document with a repeated window: the runs of lines to keep, as (start, length) arrays, and where the last run starts."""
    order = Window.partitionBy("_id", "_own").orderBy("first")
    # Windows advance together, so the one before covers up to its last line.
    start = F.coalesce(F.lag("last").over(order) + 1, F.lit(0))
    gaps = later.select("_id", "_own", "last", start.alias("start"), (F.col("first") - start).alias("length"))
    run = F.when(F.col("length") > 0, F.struct("start", "length"))
    return gaps.groupBy("_id", "_own").agg(F.sort_array(F.collect_list(run)).alias("_runs"), (F.max("last") + 1).alias("_tail"))


def remove_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """The documents, all columns kept, with repeated passages taken out of ``text``, and the number of lines removed, sentences counted singly.

    The added column ``lines_removed`` replaces one of that name. Null texts
    stay null; a text of which nothing is left is empty. Rows that repeat an id
    and its text are one document and get the same result. Rows without an id
    come first in the order.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    packed = packed.withColumn("_own", F.xxhash64("_text"))
    gaps = kept_gaps(later_windows(packed, lines)).withColumnsRenamed({"_id": "_of", "_own": "_of_own"})
    joined = packed.join(gaps, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_own") == F.col("_of_own")), "left")
    all_lines = joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), _lines()))
    size = F.size("_lines")
    runs = F.concat("_runs", F.array(F.struct(F.col("_tail").alias("start"), (size - F.col("_tail")).alias("length"))))
    found = all_lines.withColumn("_runs", F.when(F.col("_runs").isNotNull(), runs))
    text = F.when(F.col("_runs").isNotNull(), _joined(F.col("_runs"), F.col("_lines"))).otherwise(F.col("_text"))
    kept = F.aggregate("_runs", F.lit(0), lambda sum, run: sum + run.length)
    removed = F.when(F.col("_runs").isNotNull(), size - kept).otherwise(0)
    same = [text.alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns if c != "lines_removed"]
    return found.select(*same, removed.alias("lines_removed"))
