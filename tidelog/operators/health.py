"""Feed health per micro-batch, the bad-batch streak and the circuit breaker.

A batch is bad when the event service sent no heartbeat in it, or when at
least two expected worlds sent nothing carrying their world id. One missing
world is tolerated; an empty batch is bad on both counts. The streak counts
bad batches in a row within one logger run; a good batch resets it to 0.
Five in a row trip the breaker, and the tripping batch is still logged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.envelope import is_event_heartbeat, payload_world
from tidelog.schema import DEFAULT_SPEC, EventSpec

HEALTH_COLUMNS = ("log_source", "log_batch_id", "no_heartbeat", "worlds", "missing", "is_bad", "streak")


def batch_signals(envelopes: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (log_source, log_batch_id): whether an event heartbeat came, and the worlds seen.

    Worlds are taken from every envelope, whatever its type or service. Both
    aggregates combine map-side, so a batch's size never matters.
    """
    return envelopes.groupBy("log_source", "log_batch_id").agg(
        F.max(is_event_heartbeat()).alias("has_heartbeat"),
        F.array_sort(F.collect_set(payload_world(spec))).alias("seen_worlds"),
    )


def judge(
    calendar: DataFrame,
    signals: DataFrame,
    expected_worlds: Column | Sequence[int],
    spec: EventSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Verdict for every calendar batch; batches without messages are empty and bad."""
    expected = expected_worlds
    if not isinstance(expected, Column):
        expected = F.array(*[F.lit(int(w)) for w in sorted(set(expected_worlds))]).cast(T.ArrayType(T.IntegerType()))
    empty = F.array().cast(T.ArrayType(T.IntegerType()))
    worlds = F.coalesce(F.col("seen_worlds"), empty)
    judged = (
        calendar.join(signals, ["log_source", "log_batch_id"], "left")
        .withColumn("no_heartbeat", ~F.coalesce(F.col("has_heartbeat"), F.lit(False)))
        .withColumn("worlds", worlds)
        .withColumn("missing", F.sort_array(F.array_except(expected, F.col("worlds"))))
        .withColumn("is_bad", F.col("no_heartbeat") | (F.size("missing") >= spec.missing_worlds_limit))
    )
    return judged.drop("has_heartbeat", "seen_worlds")


def with_streak(verdicts: DataFrame) -> DataFrame:
    """Add ``streak``: bad batches in a row ending at each batch, per run.

    Computed as the batch's rank minus the rank of the run's last good batch,
    which needs one ordered pass per run over the (small) per-batch table.
    """
    ordered = Window.partitionBy("log_source").orderBy("log_batch_id")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = verdicts.withColumn("_rank", F.row_number().over(ordered))
    last_good = F.max(F.when(~F.col("is_bad"), F.col("_rank"))).over(running)
    return ranked.withColumn("streak", (F.col("_rank") - F.coalesce(last_good, F.lit(0))).cast("bigint")).drop("_rank")


def trips(streaks: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per run that trips: the first batch whose streak reaches the limit, and its batch time."""
    return (
        streaks.where(F.col("streak") >= spec.bad_streak_limit)
        .groupBy("log_source")
        .agg(
            F.min("log_batch_id").alias("trip_batch"),
            F.min_by("batch_time", "log_batch_id").alias("trip_time"),
        )
    )


def until_trip(rows: DataFrame, trip_table: DataFrame) -> DataFrame:
    """Rows of batches up to and including their run's tripping batch."""
    return rows.join(trip_table.select("log_source", "trip_batch"), "log_source", "left").where(
        F.col("trip_batch").isNull() | (F.col("log_batch_id") <= F.col("trip_batch"))
    ).drop("trip_batch")


def outage_windows(health: DataFrame) -> DataFrame:
    """Maximal runs of consecutive bad batches, from the streak column.

    A bad batch with streak s belongs to the window starting at batch
    ``k - s + 1``, so windows come from one aggregation, with no extra ordering.
    """
    bad = health.where(F.col("is_bad")).withColumn("first_batch", F.col("log_batch_id") - F.col("streak") + 1)
    spans = bad.groupBy("log_source", "first_batch").agg(
        F.max("log_batch_id").alias("last_batch"),
        F.max("batch_time").alias("ended"),
        F.first("batch_seconds").alias("_bs"),
    )
    batches = F.col("last_batch") - F.col("first_batch") + 1
    return spans.select(
        "log_source",
        F.col("first_batch").cast("bigint").alias("first_batch"),
        F.col("last_batch").cast("bigint").alias("last_batch"),
        batches.cast("bigint").alias("batches"),
        F.timestamp_micros(F.unix_micros("ended") - batches * F.col("_bs").cast("bigint") * 1_000_000).alias("started"),
        "ended",
    )


def world_silence_spans(health: DataFrame) -> DataFrame:
    """Per run and expected world, maximal runs of consecutive batches missing that world."""
    silent = health.select("log_source", "log_batch_id", F.explode("missing").alias("world_id"))
    ordered = Window.partitionBy("log_source", "world_id").orderBy("log_batch_id")
    islands = silent.withColumn("_island", F.col("log_batch_id") - F.row_number().over(ordered))
    return (
        islands.groupBy("log_source", "world_id", "_island")
        .agg(F.min("log_batch_id").alias("first_batch"), F.max("log_batch_id").alias("last_batch"))
        .select(
            "log_source",
            F.col("world_id").cast("int").alias("world_id"),
            F.col("first_batch").cast("bigint").alias("first_batch"),
            F.col("last_batch").cast("bigint").alias("last_batch"),
            (F.col("last_batch") - F.col("first_batch") + 1).cast("bigint").alias("batches"),
        )
    )
