"""Activity reports over reconciled events.

Counts of events always weight each distinct event by ``_repeated``; counting
log rows would count logger copies instead of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.time import date_from_epoch
from tidelog.operators.admission import late_event_admission
from tidelog.operators.reconcile import REPEATED
from tidelog.schema import DEFAULT_SPEC, EventSpec


def daily_event_counts(reconciled: DataFrame) -> DataFrame:
    """Events and distinct events per (date, world_id, event_name)."""
    return reconciled.groupBy("date", "world_id", "event_name").agg(
        F.sum(REPEATED).cast("bigint").alias("events"), F.count(F.lit(1)).alias("distinct_events")
    )


def active_characters(log: DataFrame, spec: EventSpec = DEFAULT_SPEC, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct active characters per event day and world among admitted rows.

    The exact form counts distinct ids after a map-side distinct on (day,
    world, id), so a character holding a large share of rows collapses to one
    row per task before the shuffle. The approximate form keeps one
    HyperLogLog++ sketch per group (relative standard deviation ``rsd``),
    whose size does not grow with the log.
    """
    rows = late_event_admission(log, spec).select(
        date_from_epoch(F.col(spec.time_column)).alias("date"), spec.shard_column, spec.character_column
    )
    grouped = rows.groupBy("date", spec.shard_column)
    if approximate:
        return grouped.agg(
            F.approx_count_distinct(spec.character_column, rsd).cast("double").alias("characters_estimate")
        )
    return grouped.agg(F.countDistinct(spec.character_column).alias("characters"))


def hourly_world_activity(reconciled: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Reconciled events per UTC event-time hour and world."""
    ts = F.col(spec.time_column).cast("bigint")
    hour = F.timestamp_seconds(ts - F.pmod(ts, F.lit(3600)))
    return reconciled.groupBy(hour.alias("hour"), spec.shard_column).agg(F.sum(REPEATED).cast("bigint").alias("events"))


def character_daily_activity(reconciled: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (character, day): reconciled events and the number of event kinds.

    Both aggregates combine map-side, so the heavy character costs no more
    shuffle than any other.
    """
    return (
        reconciled.where(F.col(spec.character_column).isNotNull())
        .groupBy(spec.character_column, "date")
        .agg(F.sum(REPEATED).cast("bigint").alias("events"), F.countDistinct("event_name").alias("kinds"))
    )


def compacted_day_summary(reconciled: DataFrame) -> DataFrame:
    """Per (world_id, date): distinct events, total events and real repeats."""
    return reconciled.groupBy("world_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(REPEATED).cast("bigint").alias("events"),
        F.count(F.when(F.col(REPEATED) > 1, F.lit(1))).alias("repeated_rows"),
    )
