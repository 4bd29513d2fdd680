"""Report jobs without reference SQL, checked against brute-force Python over the same rows."""

import datetime as dt
import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from frames import data_dir
from tidelog import jobs
from tidelog.plans import feed
from tidelog.schema import EVENT_COLUMNS
from tidelog.sources import tables


def _key(r):
    return tuple("NaN" if isinstance(r[c], float) and r[c] != r[c] else (0.0 if r[c] == 0.0 and isinstance(r[c], float) else r[c]) for c in EVENT_COLUMNS)


def _admitted(r):
    if r["timestamp"] is None:
        return False
    e = dt.date(1970, 1, 1) + dt.timedelta(days=r["timestamp"] // 86400)
    return r["log_date"] == e or (r["log_date"] == e + dt.timedelta(days=1) and r["log_hour"] == 0)


@pytest.fixture(scope="module")
def log_rows(spark):
    return tables.event_log(spark, data_dir("odd")).collect()


def test_logger_pair_overlap(spark, log_rows):
    seen = defaultdict(set)
    for r in log_rows:
        if _admitted(r):
            day = dt.date(1970, 1, 1) + dt.timedelta(days=r["timestamp"] // 86400)
            seen[(day, r["log_source"])].add(_key(r))
    want = {}
    days = {d for d, _ in seen}
    for d in days:
        runs = sorted(s for dd, s in seen if dd == d)
        for a, b in combinations(runs, 2):
            A, B = seen[(d, a)], seen[(d, b)]
            want[(d, a, b)] = (len(A & B), len(A - B), len(B - A))
    got = {(r.date, r.source_a, r.source_b): (r.shared, r.only_a, r.only_b) for r in jobs.logger_pair_overlap(spark, data_dir("odd")).collect()}
    assert got == want


def test_suspect_replayed_batches(spark, log_rows):
    per = defaultdict(Counter)
    for r in log_rows:
        per[(r["log_source"], r["log_batch_id"])][_key(r)] += 1
    want = {}
    for (src, k), cur in per.items():
        if k > 1:
            overlap = sum((cur & per.get((src, k - 1), Counter())).values())
            if overlap:
                want[(src, k)] = (sum(cur.values()), overlap)
    got = {(r.log_source, r.log_batch_id): (r.rows, r.overlap) for r in jobs.suspect_replayed_batches(spark, data_dir("odd")).collect()}
    assert got == want


def _envelopes(value):
    try:
        doc = json.loads(value)
    except (ValueError, TypeError):
        return None
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list):
        return [d for d in doc if isinstance(d, dict)]
    return []


def test_heartbeat_gaps(spark):
    msgs = tables.feed_messages(spark, data_dir("sf0.01")).collect()
    beats = defaultdict(list)
    for m in msgs:
        envs = _envelopes(m.value) or []
        if any(e.get("type") == "heartbeat" and e.get("service") == "event" for e in envs):
            beats[m.log_source].append(m.received_at)
    got = {r.log_source: r for r in jobs.heartbeat_gaps(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(beats)
    for src, times in beats.items():
        times.sort()
        r = got[src]
        assert r.heartbeats == len(times) and r.first_heartbeat == times[0] and r.last_heartbeat == times[-1]
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        assert (r.max_gap_seconds is None) if not gaps else r.max_gap_seconds == pytest.approx(max(gaps), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_characters_within_five_percent(spark, folder):
    exact = {(r.date, r.world_id): r.characters for r in jobs.active_characters_daily(spark, data_dir(folder)).collect()}
    approx = {(r.date, r.world_id): r.characters_estimate for r in jobs.active_characters_daily_approx(spark, data_dir(folder)).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_payload_schema_drift(spark):
    msgs = tables.feed_messages(spark, data_dir("sf0.01")).collect()
    known = set(EVENT_COLUMNS)
    want = Counter()
    for m in msgs:
        try:
            doc = json.loads(m.value, object_pairs_hook=lambda pairs: {"__keys__": [k for k, _ in pairs], **dict(pairs)})
        except ValueError:
            continue
        envs = [doc] if isinstance(doc, dict) else [d for d in doc if isinstance(d, dict)] if isinstance(doc, list) else []
        for e in envs:
            if e.get("type") == "serviceMessage" and e.get("service") == "event" and isinstance(e.get("payload"), dict):
                for k in set(e["payload"]["__keys__"]) - known:
                    want[k] += 1
    got = {r.key_name: r.envelopes for r in jobs.payload_schema_drift(spark, data_dir("sf0.01")).collect()}
    assert got == dict(want)


def test_quarantine_partitions_the_feed(spark):
    folder = data_dir("sf0.01")
    quarantine = {r.message_id: r.reason for r in jobs.decode_quarantine(spark, folder).collect()}
    logged = {r.message_id for r in jobs.log_lineage_columns(spark, folder).collect()}
    trips = {r.log_source: r.trip_batch for r in jobs.circuit_breaker_trip(spark, folder).collect()}
    assigned = {r.message_id: (r.log_source, r.log_batch_id) for r in jobs.feed_batch_assignment(spark, folder).collect()}
    all_ids = {r.message_id for r in tables.feed_messages(spark, folder).select("message_id").collect()}
    kept = {m for m in logged if m in assigned and (assigned[m][0] not in trips or assigned[m][1] <= trips[assigned[m][0]])}
    assert set(quarantine) == all_ids - kept
    for m, reason in quarantine.items():
        if m not in assigned:
            assert reason == "no_batch"
        elif assigned[m][0] in trips and assigned[m][1] > trips[assigned[m][0]]:
            assert reason == "after_trip"
        else:
            assert reason in ("not_json", "no_envelope", "heartbeat", "other")


def test_quarantine_reasons_of_single_messages(spark):
    beat = '{"type": "heartbeat", "service": "event"}'
    want = {  # made up for the test
        "{": "not_json",
        "": "not_json",
        beat + " x": "not_json",
        "1] [2": "not_json",
        "1, 2": "not_json",
        "null": "no_envelope",
        "7": "no_envelope",
        "[]": "no_envelope",
        beat: "heartbeat",
        f"[{beat}, {beat}]": "heartbeat",
        '{"type": "heartbeat", "service": "event", "a": 1, "a": 2}': "heartbeat",
        '{"type": "serviceStateChanged"}': "other",
    }
    at = dt.datetime(2026, 3, 2, 12)
    messages = spark.createDataFrame([(i, "run", at, text) for i, text in enumerate(want)], "message_id long, log_source string, received_at timestamp, value string")
    runs = spark.createDataFrame([("run", "host", at, None, 60)], "log_source string, host string, started_at timestamp, stopped_at timestamp, batch_seconds int")
    no_trips = spark.createDataFrame([], "log_source string, trip_batch long")
    got = {r.message_id: r.reason for r in feed.decode_quarantine(messages, runs, trip_table=no_trips).collect()}
    assert {text: got.get(i) for i, text in enumerate(want)} == want


def test_only_object_payloads_have_unknown_keys(spark):
    head = '{"type": "serviceMessage", "service": "event", "payload": '
    texts = [head + '{"new_key": 1, "new_key": 2, "world_id": "1"}}', head + '"{\\"other\\": 1}"}', head + "[1]}"]
    got = feed.payload_schema_drift(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    assert [(r.key_name, r.envelopes) for r in got] == [("new_key", 1)]
