"""The estimate of events that no logger caught, where the true number is known."""

import datetime as dt

from pyspark.sql import functions as F

from tidelog.reports.loggers import unseen_estimate
from tidelog.schema import DEFAULT_SPEC

START = 1772496000  # 2026-03-03 00:00 UTC


def test_estimate_is_close_to_the_known_total(spark):
    # Made-up log: of 3,600 events in the hour, each of two loggers misses about a fifth by chance.
    events = spark.range(3600).select((F.lit(START) + F.col("id")).cast("int").alias("timestamp"), F.explode(F.array(F.lit("a"), F.lit("b"))).alias("log_source"))
    caught = events.where(F.pmod(F.xxhash64("timestamp", "log_source"), F.lit(5)) > 0)
    types = {f.name: f.dataType for f in DEFAULT_SPEC.log_struct()}
    lineage = {"log_date": F.lit(dt.date(2026, 3, 3)), "log_hour": F.lit(0), "log_batch_id": F.lit(1).cast("long")}
    log = caught.select(*[F.col(c) if c in caught.columns else lineage.get(c, F.lit(None).cast(t)).alias(c) for c, t in types.items()])
    runs = spark.createDataFrame([("a", "one"), ("a", "one")], "log_source string, host string")
    (row,) = unseen_estimate(log, runs).collect()
    assert row.loggers == 2 and row.seen < 3600
    assert abs(row.seen + row.unseen - 3600) < 60
    (alone,) = unseen_estimate(log.where("log_source = 'a'"), runs).collect()
    assert alone.loggers == 1 and alone.unseen is None
    (same,) = unseen_estimate(log.where("log_source = 'a'").union(log.where("log_source = 'a'").withColumn("log_source", F.lit("b")).select(*log.columns)), runs).collect()
    assert same.unseen == 0
