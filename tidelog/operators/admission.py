"""Which logged rows count for which event day.

The log is stored by arrival time; compaction works by event time. A row of
event day E is admitted only when it was logged during E or in hour 00 of
E+1 (the grace hour). Earlier and later copies are lost, however close to
midnight the event was. All days are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.time import day_start_seconds, epoch_day, parse_day
from tidelog.schema import DEFAULT_SPEC, EventSpec, LINEAGE_COLUMNS

ONE_DAY = dt.timedelta(days=1)


def admitted(spec: EventSpec = DEFAULT_SPEC) -> Column:
    """True when a log row counts for its own event day (null time: false).

    Compares whole day numbers, so no per-row date formatting is needed.
    """
    ts = F.col(spec.time_column)
    event_day = epoch_day(ts)
    log_day = F.unix_date(F.col("log_date"))
    on_time = (log_day == event_day) | ((log_day == event_day + 1) & (F.col("log_hour") == 0))
    return F.coalesce(ts.isNotNull() & on_time, F.lit(False))


def late_event_admission(log: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep each row only if logged during its event day or the next day's first hour."""
    return log.where(admitted(spec))


def event_day_filter(df: DataFrame, day: str | dt.date, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep rows with ``day 00:00 <= time < day+1 00:00`` (half open; null drops)."""
    start = day_start_seconds(parse_day(day))
    ts = F.col(spec.time_column)
    return df.where((ts >= F.lit(start)) & (ts < F.lit(start + 86400)))


def grace_partitions(day: str | dt.date) -> Column:
    """The arrival partitions a compaction of ``day`` reads: the day plus hour 00 of the next."""
    d = parse_day(day)
    return (F.col("log_date") == F.lit(d)) | (
        (F.col("log_date") == F.lit(d + ONE_DAY)) & (F.col("log_hour") == 0)
    )


def log_day_grace_scan(log: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows logged on ``day`` or in hour 00 of the next day; no event-time filter."""
    return log.where(grace_partitions(day))


def drop_lineage(log: DataFrame) -> DataFrame:
    """Remove batch number, arrival date and hour; keep the run id."""
    return log.drop(*[c for c in LINEAGE_COLUMNS if c != "log_source"])


def day_rows(log: DataFrame, day: str | dt.date, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """The admitted rows of one event day: grace partitions, then the event-time range.

    Both predicates are plain comparisons, so they reach the scan as
    partition filters or pushed filters.
    """
    return event_day_filter(log_day_grace_scan(log, day), day, spec)
