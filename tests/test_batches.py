"""Batch assignment and the batch calendar on small made-up feeds with odd rows."""

import datetime as dt

from tidelog.operators.batches import batch_calendar, feed_batch_assignment
from tidelog.plans import feed

T0 = dt.datetime(2026, 3, 3, 10, 0, 0)


def _ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _setup(spark):
    runs = spark.createDataFrame(
        [
            ("a", "h1", T0, _ts(35), 10),
            ("a", "h1", T0, _ts(35), 10),  # the same run listed twice
            ("b", "h2", _ts(5), None, 10),  # crashed: no stop recorded
            ("c", "h3", _ts(0), _ts(30), 10),  # registered, never sends anything
        ],
        "log_source string, host string, started_at timestamp, stopped_at timestamp, batch_seconds int",
    )
    messages = spark.createDataFrame(
        [
            (1, "a", _ts(-1), "early"),
            (2, "a", _ts(0), "first instant"),
            (3, "a", _ts(9.999999), "end of batch 1"),
            (4, "a", _ts(10), "start of batch 2"),
            (5, "a", _ts(34.5), "last batch"),
            (6, "a", _ts(35), "at the stop"),
            (7, "b", _ts(5), "b first"),
            (8, "b", _ts(41), "b later"),
            (9, "zz", _ts(3), "unregistered run"),
            (10, "a", _ts(34.5), "last batch"),
        ],
        "message_id long, log_source string, received_at timestamp, value string",
    )
    return runs, messages


def test_assignment(spark):
    runs, messages = _setup(spark)
    got = {r.message_id: (r.log_source, r.log_batch_id, r.batch_time) for r in feed_batch_assignment(messages, runs).collect()}
    assert got == {
        2: ("a", 1, _ts(10)),
        3: ("a", 1, _ts(10)),
        4: ("a", 2, _ts(20)),
        5: ("a", 4, _ts(40)),
        10: ("a", 4, _ts(40)),
        7: ("b", 1, _ts(15)),
        8: ("b", 4, _ts(45)),
    }


def test_calendar_includes_empty_batches(spark):
    runs, messages = _setup(spark)
    got = {(r.log_source, r.log_batch_id): (r.batch_time, r.messages) for r in batch_calendar(messages, runs).collect()}
    assert got == {
        ("a", 1): (_ts(10), 2),
        ("a", 2): (_ts(20), 1),
        ("a", 3): (_ts(30), 0),
        ("a", 4): (_ts(40), 2),
        ("b", 1): (_ts(15), 1),
        ("b", 2): (_ts(25), 0),
        ("b", 3): (_ts(35), 0),
        ("b", 4): (_ts(45), 1),
    }


def test_rows_carry_the_date_and_hour_of_their_batchs_end(spark):
    # A made-up run that logs around midnight: its third batch ends with the day, its fourth in the next hour.
    start = dt.datetime(2026, 3, 3, 23, 59, 30)
    runs = spark.createDataFrame([("n", "h", start, None, 10)], "log_source string, host string, started_at timestamp, stopped_at timestamp, batch_seconds int")
    event = '{"type":"serviceMessage","service":"event","payload":{"world_id":"1"}}'
    times = [start + dt.timedelta(seconds=s) for s in (5, 19.999999, 20, 30)]
    messages = spark.createDataFrame([(k, "n", t, event) for k, t in enumerate(times)], "message_id long, log_source string, received_at timestamp, value string")
    rows = feed.log_rows(feed.batched_envelopes(messages, runs), keep_ids=True).collect()
    assert {r.message_id: (r.log_date.isoformat(), r.log_hour, r.log_source, r.log_batch_id) for r in rows} == {
        0: ("2026-03-03", 23, "n", 1),
        1: ("2026-03-03", 23, "n", 2),
        2: ("2026-03-04", 0, "n", 3),
        3: ("2026-03-04", 0, "n", 4),
    }
