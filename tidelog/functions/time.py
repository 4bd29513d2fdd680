"""Event-time and arrival-time helpers, all in UTC whatever the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_day(seconds: Column) -> Column:
    """Whole UTC days since 1970-01-01 of an epoch-seconds column (floor)."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")


def date_from_epoch(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(epoch_day(seconds))


def date_text_from_epoch(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds as ``yyyy-MM-dd`` text."""
    return F.date_format(date_from_epoch(seconds), "yyyy-MM-dd")


def day_start_seconds(day: dt.date) -> int:
    """UTC midnight of ``day`` in epoch seconds."""
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def parse_day(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
MICROS_PER_HOUR = 3600 * 1_000_000


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of(ts: Column) -> Column:
    """UTC hour (0-23) of a timestamp, independent of the session zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
