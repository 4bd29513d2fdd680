"""Looking back and ahead in long event sequences without ordering a whole sequence in one task.

A sequence, such as all events of one busy character, is cut into days. Rows
are ordered within each day only. What earlier days leave behind is one row a
day, and these few rows are ordered over the whole sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.time import epoch_day


def with_last(rows: DataFrame, keys: Sequence[str], time: str, value: str, before: str, ahead: bool = False) -> DataFrame:
    """``rows`` with the column ``before``: the last non-null ``value`` at an earlier time of the same sequence, or null.

    With ``ahead`` it is the first non-null one at a later time. ``keys`` name
    a sequence; neither they nor ``time`` (epoch seconds) may be null, and a
    sequence has one row for each time.
    """
    day, carried, within = (f"_{before}_{part}" for part in ("day", "carried", "within"))
    dated = rows.withColumn(day, epoch_day(F.col(time)))
    known = F.when(F.col(value).isNotNull(), F.col(time))
    left = dated.groupBy(*keys, day).agg((F.min_by if ahead else F.max_by)(value, known).alias(carried))

    def order(column: str):
        return F.col(column).desc() if ahead else F.col(column).asc()

    earlier_days = Window.partitionBy(*keys).orderBy(order(day)).rowsBetween(Window.unboundedPreceding, -1)
    left = left.select(*keys, day, F.last(carried, ignorenulls=True).over(earlier_days).alias(carried))
    same_day = Window.partitionBy(*keys, day).orderBy(order(time)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dated.withColumn(within, F.last(value, ignorenulls=True).over(same_day))
        .join(left, [*keys, day])
        .select(*rows.columns, F.coalesce(within, carried).alias(before))
    )
