"""Merging the log's many small batch folders into one file per hour and logger run.

The ingest writes a folder per batch, a thousand and more a day for each run.
A merged log holds the same rows in far fewer files, and every reader of the
log takes it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.reports.files import row_checksum
from tidelog.sources.logstore import read_log, write_hours


def merge_hours(spark: SparkSession, log_base: str, out: str) -> DataFrame:
    """Write the log at ``log_base`` merged to ``out`` and return it as read back.

    The old log stays as it is. Fails if ``out`` exists, or if the new log
    doesn't hold exactly the old one's rows.
    """
    log = read_log(spark, log_base)
    write_hours(log, out)
    merged = read_log(spark, out)
    if row_checksum(merged) != row_checksum(log):
        raise RuntimeError(f"the merged log at {out} differs from {log_base}")
    return merged
