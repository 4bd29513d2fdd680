"""Loading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "event_log")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feed_messages")


def logger_runs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "logger_runs")


def worlds(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "worlds")


def compacted_history(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "compacted_history")


def compaction_requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "compaction_requests")
