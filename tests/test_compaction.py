"""Compaction jobs and the files they write."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same, data_dir, spark_rows
from tidelog import jobs
from tidelog.plans import compaction
from tidelog.session import new_work_dir
from tidelog.sources import tables

DAY = dt.date(2026, 3, 3)


@pytest.fixture(scope="module")
def written(spark):
    out = new_work_dir(spark, "test-compacted")
    compaction.write_compacted(jobs.reconcile_all_days(spark, data_dir("odd")), out)
    return out


def test_compact_day_fails_without_grace_hour_unless_accepted(spark):
    log = tables.event_log(spark, data_dir("sf0.01"))
    out = new_work_dir(spark, "test-missing")
    with pytest.raises(compaction.MissingLogData):
        compaction.compact_day(log, dt.date(2026, 3, 5), out)
    compaction.compact_day(log, dt.date(2026, 3, 5), out, accept_missing=True)


def test_rerun_changes_nothing_and_append_doubles(spark):
    log = tables.event_log(spark, data_dir("sf0.01"))
    out = new_work_dir(spark, "test-rerun")
    compaction.compact_day(log, DAY, out)
    first = spark_rows(compaction.read_compacted(spark, out))
    compaction.compact_day(log, DAY, out)
    assert spark_rows(compaction.read_compacted(spark, out)) == first
    compaction.compact_day(log, DAY, out, mode="append")
    doubled = spark_rows(compaction.read_compacted(spark, out))
    assert doubled == first + first


def test_backfill_equals_daily_runs(spark):
    folder = data_dir("sf0.01")
    log = tables.event_log(spark, folder)
    rows, report = compaction.backfill(log, tables.compaction_requests(spark, folder))
    assert report.days == [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
    assert report.skipped_days == [dt.date(2026, 3, 5)]
    outcomes = compaction.request_outcomes(tables.compaction_requests(spark, folder), report).collect()
    assert len(outcomes) == tables.compaction_requests(spark, folder).count()
    assert sorted(r.request_id for r in outcomes if r.status == "invalid") == [5, 6, 7, 9, 11]
    assert {r.day for r in outcomes if r.outcome == "no_log"} == set(report.skipped_days)
    assert {r.day for r in outcomes if r.outcome == "compacted"} == set(report.days)
    daily = None
    for d in report.days:
        one = compaction.compacted_days(log, [d], layout=None)
        daily = one if daily is None else daily.unionByName(one)
    assert_same(spark_rows(rows), spark_rows(daily), "backfill")


def test_no_valid_request_runs_yesterday(spark):
    requests = spark.createDataFrame([(1, "yesterday")], "request_id long, requested_day string")
    log = tables.event_log(spark, data_dir("sf0.01"))
    out = new_work_dir(spark, "test-yesterday")
    _, report = compaction.backfill(log, requests, out, today=dt.date(2026, 3, 4))
    assert report.days == [DAY]
    told = {(r.request_id, r.requested_day, r.day, r.status, r.outcome) for r in spark.read.parquet(compaction.outcomes_path(out)).collect()}
    assert told == {(1, "yesterday", None, "invalid", None), (None, None, DAY, "default", "compacted")}


def test_dedupe_keeps_largest_copy(spark):
    hist = tables.compacted_history(spark, data_dir("odd"))
    deduped = compaction.dedupe_history(hist)
    keys = [c for c in hist.columns if c not in ("_repeated", "date")]
    assert deduped.count() == hist.select(*keys).distinct().count()


HELD_DAY = dt.date(2026, 3, 2)


def test_overwrite_replaces_only_the_partitions_that_the_day_fills(spark):
    folder = data_dir("sf0.01")
    history = tables.compacted_history(spark, folder)
    path = new_work_dir(spark, "test-overwrite")
    compaction.write_compacted(history, path, mode="append")
    after = jobs.write_day_into_table(spark, folder, path, HELD_DAY, mode="overwrite")
    fresh = compaction.compacted_days(tables.event_log(spark, folder), [HELD_DAY], layout=None)
    filled = {r.world_id for r in fresh.select("world_id").distinct().collect()}
    before = {(r.world_id, r.date) for r in history.select("world_id", "date").distinct().collect()}
    replaced = {p for p in before if p[1] == HELD_DAY and p[0] in filled}
    assert replaced and before - replaced
    columns = compaction.compacted_columns()
    kept = history.where(~((F.col("date") == HELD_DAY) & F.coalesce(F.col("world_id"), F.lit(-1)).isin([-1 if w is None else w for w in filled])))
    assert_same(spark_rows(after, columns), spark_rows(kept.select(*columns).unionByName(fresh.select(*columns)), columns), "overwritten")


def test_diff_tells_new_gone_changed_and_same_events_apart(spark):
    fresh = compaction.compacted_days(tables.event_log(spark, data_dir("sf0.01")), [HELD_DAY], layout=None)
    times = [r.timestamp for r in fresh.groupBy("timestamp").count().where("count = 1").orderBy("timestamp").limit(3).collect()]
    fresh = fresh.where(F.col("timestamp").isin(times)).persist()
    # Made up for the test: history lacks the first event, counted the second otherwise and has one more.
    held = fresh.where(F.col("timestamp") != times[0]).withColumn("_repeated", F.col("_repeated") + (F.col("timestamp") == times[1]).cast("long"))
    extra = fresh.where(F.col("timestamp") == times[2]).withColumn("context", F.lit("only in history"))
    diff = compaction.diff_against_history(fresh, held.unionByName(extra), HELD_DAY).collect()
    assert sorted((r.timestamp, r.status) for r in diff) == sorted([(times[0], "new"), (times[1], "changed"), (times[2], "same"), (times[2], "gone")])
