"""Sessions, combat records and facility holds on small event sequences written out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelog.operators.sequence import with_last
from tidelog.reports import characters, territory

MIDNIGHT = 1772496000  # 2026-03-03 00:00 UTC


def events(spark, rows):
    """Events as dictionaries; every other event column is null."""
    names = ("character_id long", "attacker_character_id long", "is_headshot boolean", "event_name string", "timestamp int", "world_id int")
    names += ("zone_id int", "facility_id int", "new_faction_id int", "_repeated long")
    keys = [n.split()[0] for n in names]
    return spark.createDataFrame([tuple(r.get(k, 1 if k == "_repeated" else None) for k in keys) for r in rows], ", ".join(names)).repartition(3)


def at(seconds):
    return None if seconds is None else dt.datetime.fromtimestamp(MIDNIGHT + seconds, dt.timezone.utc).replace(tzinfo=None)


def sessions(spark, own):
    named = {"in": "PlayerLogin", "out": "PlayerLogout", "x": "GainExperience"}
    rows = [{"character_id": 5, "event_name": named[kind], "timestamp": MIDNIGHT + when, "_repeated": n} for when, kind, n in own]
    return sorted(tuple(r)[1:] for r in characters.play_sessions(events(spark, rows)).collect())


def test_session_over_midnight_ends_with_its_first_logout(spark):
    own = [(-100, "in", 2), (-50, "x", 3), (10, "x", 1), (20, "out", 1), (30, "out", 1), (40, "x", 1)]
    assert sessions(spark, own) == [(at(-100), at(20), 120, 6)]


def test_lost_logout_leaves_the_session_open_up_to_the_next_login(spark):
    own = [(-90000, "in", 1), (-10, "x", 4), (5, "in", 1), (200000, "x", 7)]
    assert sessions(spark, own) == [(at(-90000), None, None, 5), (at(5), None, None, 8)]


def test_logout_in_the_second_of_the_next_login_ends_the_earlier_session(spark):
    own = [(0, "out", 1), (1, "in", 1), (1, "out", 1), (3, "x", 1), (9, "in", 1), (9, "in", 1), (9, "out", 1), (9, "x", 5), (12, "out", 1)]
    assert sessions(spark, own) == [(at(1), at(9), 8, 3), (at(9), at(12), 3, 8)]


def test_combat_counts_and_sprees(spark):
    def death(when, victim, killer, **more):
        return {"event_name": "Death", "timestamp": MIDNIGHT + when, "character_id": victim, "attacker_character_id": killer, **more}

    rows = [
        death(-5, 2, 1), death(-5, 1, 2), death(3, 0, 1, _repeated=2), death(4, None, 1, is_headshot=True), death(5, 3, 1),
        death(6, 1, 1), death(7, 2, 1), death(8, 2, 0),
    ]
    got = {r.character_id: tuple(r)[1:] for r in characters.combat_record(events(spark, rows)).collect()}
    # Killer 1: a kill in the second of its death, then four kills, a suicide and one more kill.
    assert got == {1: (6, 1, 2, 4), 2: (1, 0, 3, 1), 3: (0, 0, 1, 0)}


def test_defences_start_no_new_hold_and_the_highest_faction_wins_a_second(spark):
    def control(when, faction, zone=2):
        return {"event_name": "FacilityControl", "timestamp": MIDNIGHT + when, "world_id": 1, "zone_id": zone, "facility_id": 7, "new_faction_id": faction}

    rows = [control(-5, 1), control(5, 1), control(90000, 1), control(90001, 2), control(90001, 3), control(90009, 1), control(0, None), control(1, 2, zone=None)]
    got = sorted(tuple(r)[3:] for r in territory.control_spans(events(spark, rows)).collect())
    assert got == [(1, at(-5), at(90001)), (1, at(90009), None), (3, at(90001), at(90009))]


@pytest.mark.parametrize("ahead", [False, True])
def test_last_value_before_equals_a_plain_scan(spark, ahead):
    times = [k * 9973 % 400_000 for k in range(200)]
    rows = [(k % 2, t, None if t % 3 else t) for k, t in enumerate(times)]
    frame = spark.createDataFrame(rows, "id int, t int, v int")
    got = {(r.id, r.t): r.found for r in with_last(frame, ["id"], "t", "v", "found", ahead=ahead).collect()}
    for key, t, _ in rows:
        others = [v for i, s, v in rows if i == key and v is not None and (s > t if ahead else s < t)]
        assert got[key, t] == ((min(others) if ahead else max(others)) if others else None)


def test_no_task_orders_a_busy_character_as_a_whole(spark):
    # Half of all events are one character's, over ten days: each day is a group of its own.
    frame = spark.range(10_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("id"), (F.col("id") * 86).alias("t"), F.col("id").alias("v"))
    plan = with_last(frame, ["id"], "t", "v", "found")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and "_found_day" in plan
    assert all("_found_day" in line or "_found_carried" in line for line in plan.splitlines() if "Window [last(" in line)
