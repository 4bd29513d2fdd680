"""Reports over the raw feed: heartbeat regularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Heartbeat gaps are first measured inside hourly buckets of a run, then
# across bucket borders, so no single task ever orders a whole run.
GAP_BUCKET_MICROS = 3600 * 1_000_000


def heartbeat_gaps(heartbeats: DataFrame) -> DataFrame:
    """Per run: heartbeat messages, first and last, and the longest gap in seconds.

    ``heartbeats`` has log_source and received_at, one row per heartbeat
    message. The largest gap between consecutive heartbeats is the larger of
    the largest gap inside any bucket and the largest gap between one
    non-empty bucket's last heartbeat and the next one's first.
    """
    us = F.unix_micros("received_at")
    hb = heartbeats.select("log_source", us.alias("_us"), F.floor(us / F.lit(GAP_BUCKET_MICROS)).alias("_bucket"))
    inner_w = Window.partitionBy("log_source", "_bucket").orderBy("_us")
    inner = (
        hb.withColumn("_gap", F.col("_us") - F.lag("_us").over(inner_w))
        .groupBy("log_source", "_bucket")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("_us").alias("_first"),
            F.max("_us").alias("_last"),
            F.max("_gap").alias("_inner_gap"),
        )
    )
    cross_w = Window.partitionBy("log_source").orderBy("_bucket")
    per_bucket = inner.withColumn("_cross_gap", F.col("_first") - F.lag("_last").over(cross_w))
    return per_bucket.groupBy("log_source").agg(
        F.sum("_n").cast("bigint").alias("heartbeats"),
        F.timestamp_micros(F.min("_first")).alias("first_heartbeat"),
        F.timestamp_micros(F.max("_last")).alias("last_heartbeat"),
        (F.greatest(F.max("_inner_gap"), F.max("_cross_gap")) / F.lit(1_000_000.0)).alias("max_gap_seconds"),
    )


# Quantiles reported for the delay between an event and its arrival.
DELAY_QUANTILES = (0.5, 0.9, 0.99)


def arrival_delay(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per logger run and UTC event day: how long events took to reach the logger.

    ``events`` holds ``log_source``, ``received_at`` and the event time
    ``timestamp`` (epoch seconds) of each service event. The delay is
    ``received_at - timestamp`` in seconds (negative when the event's clock is
    ahead). Quantiles use ``percentile_approx``, whose sketches merge
    map-side, so a run holding most events costs no more than any other.
    """
    delay = (F.unix_micros("received_at") / F.lit(1_000_000.0)) - F.col("timestamp").cast("double")
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    quantiles = F.percentile_approx(delay, list(DELAY_QUANTILES), accuracy)
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("log_source", day.alias("date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min(delay).alias("min_delay_seconds"),
            quantiles.alias("_q"),
            F.max(delay).alias("max_delay_seconds"),
            F.count(F.when(delay > 3600, F.lit(1))).alias("over_one_hour"),
        )
        .select(
            "log_source",
            "date",
            "events",
            "min_delay_seconds",
            F.col("_q")[0].alias("p50_delay_seconds"),
            F.col("_q")[1].alias("p90_delay_seconds"),
            F.col("_q")[2].alias("p99_delay_seconds"),
            "max_delay_seconds",
            "over_one_hour",
        )
    )
