"""Physical layout of the compacted table: clustering and in-file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def layout_partitions(df: DataFrame, num_partitions: int | None = None) -> int:
    """Task count for a layout exchange: given, or the session's shuffle partitions.

    A fixed count keeps adaptive execution from merging the output
    partitions of a small write into one task, which would write every
    folder serially.
    """
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def cluster_partitions(df: DataFrame, columns: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Send all rows of each output partition value to one task (one file per partition per write)."""
    return df.repartition(layout_partitions(df, num_partitions), *[F.col(c) for c in columns])


def range_partitions(df: DataFrame, columns: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on the sort key: balanced tasks, each holding a sorted slice."""
    cols = [F.col(c).asc_nulls_first() for c in columns]
    return df.repartitionByRange(layout_partitions(df, num_partitions), *cols)


def sort_within(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order each task ascending, nulls first; no global order."""
    return df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in columns])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work (JSON parsing, casts) at least one task per core.

    Only a scan with fewer input splits than cores, such as one small file,
    is spread by a round-robin repartition; inputs with enough splits are left
    as they are, so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
