"""Cutting each logger run's feed into processing-time micro-batches.

A run starts at ``started_at`` and cuts a batch every ``batch_seconds``:
batch k covers ``[started_at + (k-1)*b, started_at + k*b)`` and its batch time
is the end of that span. Messages before the start, at or after the stop,
or of runs missing from the registry belong to no batch. All arithmetic is in
integer microseconds, so no time zone or rounding enters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.bounded import DEFAULT_BROADCAST_ROWS, within_rows

MICROS = 1_000_000
# Long runs are expanded in chunks of this many batches so one run's calendar
# is spread over several tasks.
CALENDAR_CHUNK = 4096


class Registry:
    """The logger-run registry, deduplicated, with its size checked once.

    Everything keyed by run (trips, per-run bounds) is at most as large as
    the registry, so one check decides whether such tables are broadcast.
    """

    def __init__(self, runs: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.table = run_registry(runs)
        self.small = within_rows(runs, max_broadcast_rows)

    def hint(self, df: DataFrame) -> DataFrame:
        """Broadcast a per-run table when the registry is proven small."""
        return F.broadcast(df) if self.small else df


def as_registry(runs: "DataFrame | Registry") -> Registry:
    return runs if isinstance(runs, Registry) else Registry(runs)


def run_registry(runs: DataFrame) -> DataFrame:
    """One row per logger run (repeated registry entries are identical copies)."""
    return (
        runs.select("log_source", "host", "started_at", "stopped_at", "batch_seconds")
        .dropDuplicates(["log_source"])
        .select(
            "log_source",
            "host",
            "started_at",
            "stopped_at",
            "batch_seconds",
            F.unix_micros("started_at").alias("_start_us"),
            F.unix_micros("stopped_at").alias("_stop_us"),
            (F.col("batch_seconds").cast("bigint") * F.lit(MICROS)).alias("_batch_us"),
        )
    )


def _batch_time(k: str = "log_batch_id"):
    return F.timestamp_micros(F.col("_start_us") + F.col(k) * F.col("_batch_us"))


def message_batches(messages: DataFrame, runs: "DataFrame | Registry") -> DataFrame:
    """Messages of registered runs with their ``log_batch_id``, null when outside the run's batches.

    Keeps the registry columns (``_start_us``, ``_stop_us``, ``_batch_us``,
    ``batch_seconds``) for later batch arithmetic.
    """
    reg = as_registry(runs)
    t_us = F.unix_micros("received_at")
    in_run = (t_us >= F.col("_start_us")) & (F.col("_stop_us").isNull() | (t_us < F.col("_stop_us")))
    batch = F.expr("(unix_micros(received_at) - _start_us) div _batch_us").cast("bigint") + 1
    return messages.join(reg.hint(reg.table), "log_source", "inner").withColumn(
        "log_batch_id", F.when(in_run, batch)
    )


def assign_batches(messages: DataFrame, runs: "DataFrame | Registry", keep_registry: bool = False) -> DataFrame:
    """Messages that fall in a batch, with ``log_batch_id`` (from 1) and ``batch_time``."""
    out = (
        message_batches(messages, runs)
        .where(F.col("log_batch_id").isNotNull())
        .withColumn("batch_time", _batch_time())
    )
    if keep_registry:
        return out
    return out.drop("host", "started_at", "stopped_at", "batch_seconds", "_start_us", "_stop_us", "_batch_us")


def feed_batch_assignment(messages: DataFrame, runs: "DataFrame | Registry") -> DataFrame:
    return assign_batches(messages, runs).select(
        "message_id", "log_source", "log_batch_id", "batch_time", "value"
    )


def batch_counts(messages: DataFrame, runs: "DataFrame | Registry") -> DataFrame:
    """Messages per (log_source, log_batch_id); a null batch holds a run's messages outside its batches."""
    return (
        message_batches(messages.select("log_source", "received_at"), runs)
        .groupBy("log_source", "log_batch_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def batch_calendar(messages: DataFrame, runs: "DataFrame | Registry", facts: DataFrame | None = None) -> DataFrame:
    """Every batch 1..K of every run that has messages, empty ones included.

    K is the last batch that starts before ``stopped_at``; a run with no
    recorded stop ends with the batch of its last message. ``facts`` is a
    per-(run, batch) table with a ``messages`` column, as from
    :func:`batch_counts`, so the feed is scanned once; any other columns in it
    are carried to the calendar rows. Columns: log_source, log_batch_id,
    batch_time, messages, batch_seconds, plus the carried ones.
    """
    reg = as_registry(runs)
    registry = reg.table
    facts = facts if facts is not None else batch_counts(messages, reg)
    counts = facts.where(F.col("log_batch_id").isNotNull())
    last_seen = counts.groupBy("log_source").agg(F.max("log_batch_id").alias("_last_k"))
    with_messages = facts.select("log_source").distinct()
    span_us = F.col("_stop_us") - F.col("_start_us")
    stop_k = F.when(span_us > 0, F.expr("(_stop_us - _start_us + _batch_us - 1) div _batch_us")).otherwise(F.lit(0))
    bounds = (
        registry.join(with_messages, "log_source", "left_semi")
        .join(reg.hint(last_seen), "log_source", "left")
        .withColumn(
            "_k",
            F.when(F.col("_stop_us").isNotNull(), stop_k).otherwise(F.coalesce(F.col("_last_k"), F.lit(0))).cast("bigint"),
        )
        .where(F.col("_k") >= 1)
    )
    chunks = bounds.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_k - 1) div {CALENDAR_CHUNK}")))
    ).repartition("log_source", "_chunk")
    batches = chunks.withColumn(
        "log_batch_id",
        F.explode(
            F.sequence(
                F.col("_chunk") * CALENDAR_CHUNK + 1,
                F.least(F.col("_k"), (F.col("_chunk") + 1) * CALENDAR_CHUNK),
            )
        ),
    )
    carried = [c for c in counts.columns if c not in ("log_source", "log_batch_id", "messages")]
    return (
        batches.join(counts, ["log_source", "log_batch_id"], "left")
        .select(
            "log_source",
            "log_batch_id",
            _batch_time().alias("batch_time"),
            F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
            "batch_seconds",
            *carried,
        )
    )
