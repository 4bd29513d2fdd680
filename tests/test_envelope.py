"""Parsing feed messages into envelopes: which messages give logged rows, heartbeats and worlds."""

from pyspark.sql import functions as F

from tidelog.functions.envelope import filter_service_events, is_event_heartbeat, parse_envelopes, payload_world, typed_columns

# Made-up feed messages for the test, including damaged ones.
SERVICE = '{"type":"serviceMessage","service":"event","payload":{"world_id":"1","timestamp":"1704153600"}}'
MESSAGES = [
    (1, SERVICE),
    (2, '{"type":"serviceMessage","service":"event","payload":{"world_id":1,"timestamp":1704153600,"extra":"x"}}'),
    (3, f"[{SERVICE},{SERVICE}]"),
    (4, '{"type":"serviceMessage","service":"event"}'),
    (5, '{"type":"heartbeat","service":"event"}'),
    (6, '{"type":"heartbeat","service":"push"}'),
    (7, '{"type":"other","payload":{"world_id":"13"}}'),
    (8, "not json"),
    (9, ""),
    (10, SERVICE[:40]),
    (11, SERVICE[:-1]),
    (12, '{"type":"serviceMessage","service":"event","payload":{"world_id":"1","timestamp":'),
    (13, '{"type":"serviceMessage","service":"event","payload":"x"}'),
    (14, "null"),
    (15, "[]"),
    (17, f"[1,{SERVICE}]"),
    (18, f"[null,{SERVICE}]"),
    (16, '{"type":"ServiceMessage","service":"event","payload":{"world_id":"1"}}'),
]


def _envelopes(spark):
    return parse_envelopes(spark.createDataFrame(MESSAGES, "message_id long, value string"))


def test_logged_rows_per_message(spark):
    kept = filter_service_events(_envelopes(spark)).groupBy("message_id").count().collect()
    counts = {r.message_id: r["count"] for r in kept}
    assert counts == {1: 1, 2: 1, 3: 2, 4: 1, 12: 1, 13: 1, 18: 1}


def test_unquoted_numbers_and_unknown_keys_give_the_same_row(spark):
    rows = filter_service_events(_envelopes(spark)).where(F.col("message_id").isin(1, 2)).select(*typed_columns()).collect()
    assert rows[0] == rows[1]
    assert rows[0]["world_id"] == 1 and rows[0]["timestamp"] == 1704153600


def test_damaged_messages_keep_nulls_only(spark):
    rows = filter_service_events(_envelopes(spark)).where(F.col("message_id").isin(4, 12, 13)).select(*typed_columns()).collect()
    assert all(all(v is None for v in r) for r in rows)


def test_heartbeats_and_worlds(spark):
    env = _envelopes(spark)
    hb = {r.message_id for r in env.where(is_event_heartbeat()).collect()}
    assert hb == {5}
    worlds = {r.message_id: r.w for r in env.select("message_id", payload_world().alias("w")).collect()}
    assert worlds[7] == 13 and worlds[1] == 1 and worlds[4] is None


def test_positions_count_from_zero_within_a_message(spark):
    pos = sorted(r.position for r in _envelopes(spark).where(F.col("message_id") == 3).collect())
    assert pos == [0, 1]
