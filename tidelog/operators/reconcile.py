"""Multiset reconciliation of copies made by overlapping logger runs.

Events carry no id, so two equal rows may be two real events or one event
logged twice. Within one logger run every copy is a real repeat; across runs
copies overlap. For each distinct event value the reconciled count is the
largest count any single run saw:

    _repeated(v) = max over runs r of |{rows of r equal to v}|

The key is all event columns. Spark's grouping treats nulls as equal, all
NaNs as equal and -0.0 as 0.0, which is exactly the equality wanted here.
In a small log a hot value (one event copied many times) collapses before any
shuffle. A large log is first dealt out by event value (see ``by_value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.time import date_from_epoch
from tidelog.operators.layout import cluster_partitions, range_partitions, sort_within
from tidelog.schema import DEFAULT_SPEC, EventSpec

REPEATED = "_repeated"
# Log rows that one task groups by event value: a distinct one takes up to three kilobytes of its memory.
TASK_ROWS = 100_000


def by_value(rows: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Log rows ready to be grouped by event value in bounded memory, however large the log is.

    Hardly any two rows of a task's input are equal, so grouping them before a
    shuffle would keep nearly all of them in memory. The rows of a large log
    are therefore dealt out by value to as many tasks as they need, which serve
    every later grouping by value too. A log that its tasks can hold stays as it is.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    # Grouping takes -0.0 for 0.0 and so would shuffle again if fractions had a part in this.
    return rows.repartition(tasks, *[c for c, t in spec.fields if not isinstance(t, T.FractionalType)])


def per_source_counts(rows: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (event value, log_source) with the number of equal rows in that run."""
    keys = [*spec.columns, "log_source"]
    return by_value(rows, spec).groupBy(*keys).agg(F.count(F.lit(1)).alias(REPEATED))


def max_across_sources(
    counts: DataFrame, spec: EventSpec = DEFAULT_SPEC, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """One row per event value with the largest per-run count."""
    keys = [*spec.columns, *extra_keys]
    return counts.groupBy(*keys).agg(F.max(REPEATED).cast("bigint").alias(REPEATED))


def reconcile(rows: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Event columns plus ``_repeated`` for already admitted rows."""
    return max_across_sources(per_source_counts(rows, spec), spec)


def reconcile_by_day(
    rows: DataFrame,
    spec: EventSpec = DEFAULT_SPEC,
    layout: str | None = "cluster",
    num_partitions: int | None = None,
) -> DataFrame:
    """Reconciled events with their UTC ``date``, laid out for the compacted table.

    ``layout``:
      * ``"cluster"`` merges the copies on tasks balanced by event value, then
        sends each (world_id, date) to one task that only sorts, so a write
        gives one sorted file per output partition.
      * ``"range"`` range-partitions on the sort key instead; partitions are
        balanced even when one world dominates a day, at the price of several
        sorted files per output partition.
      * ``None`` leaves partitioning to Spark (no sort).

    The date is derived from the event time, so adding it to the second
    grouping key changes no group; it lets the range exchange double as the
    exchange of the second aggregation.
    """
    counts = per_source_counts(rows, spec).withColumn("date", date_from_epoch(F.col(spec.time_column)))
    if layout == "range":
        counts = range_partitions(counts, spec.sort_columns, num_partitions)
    elif layout not in ("cluster", None):
        raise ValueError(f"unknown layout {layout!r}")
    merged = max_across_sources(counts, spec, extra_keys=("date",))
    if layout == "cluster":
        merged = cluster_partitions(merged, spec.compacted_partitions, num_partitions)
    if layout is not None:
        merged = sort_within(merged, spec.sort_columns)
    return merged.select(*spec.columns, REPEATED, "date")
