"""Feed health: verdicts, streaks against a plain loop, trips, outage windows and silences."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from tidelog import jobs
from tidelog.operators.health import judge, outage_windows, trips, with_streak, world_silence_spans


def _verdict_rows(spark, flags, source="run"):
    rows = [(source, i + 1, bad) for i, bad in enumerate(flags)]
    return spark.createDataFrame(rows, "log_source string, log_batch_id long, is_bad boolean")


def test_streak_example(spark):
    flags = [c == "B" for c in "BBBBGBBBBB"]
    got = [r.streak for r in with_streak(_verdict_rows(spark, flags)).orderBy("log_batch_id").collect()]
    assert got == [1, 2, 3, 4, 0, 1, 2, 3, 4, 5]


def test_verdicts(spark):
    cal = spark.createDataFrame([("r", k) for k in range(1, 6)], "log_source string, log_batch_id long")
    sig = spark.createDataFrame(
        [("r", 1, True, [1, 10, 13, 17]), ("r", 2, True, [1, 10, 13]), ("r", 3, True, [1, 10, 40]), ("r", 4, False, [1, 10, 13, 17])],
        "log_source string, log_batch_id long, has_heartbeat boolean, seen_worlds array<int>",
    )
    got = {r.log_batch_id: (r.is_bad, r.missing) for r in judge(cal, sig, [1, 10, 13, 17]).collect()}
    assert got == {1: (False, []), 2: (False, [17]), 3: (True, [13, 17]), 4: (True, []), 5: (True, [1, 10, 13, 17])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_health_table_streaks_trips_and_windows_match_a_loop(spark, folder):
    health = jobs._health(spark, data_dir(folder)).cache()
    rows = health.select("log_source", "log_batch_id", "is_bad", "streak", "missing").collect()
    by_run = defaultdict(list)
    for r in rows:
        by_run[r.log_source].append(r)
    want_trips, want_windows, want_silence = {}, set(), set()
    for src, batches in by_run.items():
        batches.sort(key=lambda r: r.log_batch_id)
        assert [r.log_batch_id for r in batches] == list(range(1, len(batches) + 1))
        streak, start = 0, None
        for r in batches:
            streak = streak + 1 if r.is_bad else 0
            assert r.streak == streak
            if streak >= 5 and src not in want_trips:
                want_trips[src] = r.log_batch_id
            if r.is_bad and start is None:
                start = r.log_batch_id
            if not r.is_bad and start is not None:
                want_windows.add((src, start, r.log_batch_id - 1))
                start = None
        if start is not None:
            want_windows.add((src, start, batches[-1].log_batch_id))
        for world in (1, 10, 13, 17):
            run_start = None
            for r in batches:
                if world in r.missing and run_start is None:
                    run_start = r.log_batch_id
                if world not in r.missing and run_start is not None:
                    want_silence.add((src, world, run_start, r.log_batch_id - 1))
                    run_start = None
            if run_start is not None:
                want_silence.add((src, world, run_start, batches[-1].log_batch_id))
    got_trips = {r.log_source: r.trip_batch for r in trips(health).collect()}
    assert got_trips == want_trips
    got_windows = {(r.log_source, r.first_batch, r.last_batch) for r in outage_windows(health).collect()}
    assert got_windows == want_windows
    got_silence = {(r.log_source, r.world_id, r.first_batch, r.last_batch) for r in world_silence_spans(health).collect()}
    assert got_silence == want_silence
    health.unpersist()


def test_outage_window_times(spark):
    health = jobs._health(spark, data_dir("sf0.001"))
    w = outage_windows(health).join(health.select("log_source", F.col("log_batch_id").alias("last_batch"), "batch_time", "batch_seconds"), ["log_source", "last_batch"])
    for r in w.collect():
        assert r.ended == r.batch_time
        assert (r.ended - r.started).total_seconds() == r.batches * r.batch_seconds
