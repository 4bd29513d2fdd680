"""What characters did: play sessions, combat records and how many come back.

A single character can hold a large share of all events. So events are first
merged to one row per character and second, which combines before any shuffle,
and sequences are looked at day by day (see ``operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.time import date_from_epoch
from tidelog.operators.admission import late_event_admission
from tidelog.operators.reconcile import REPEATED
from tidelog.operators.sequence import with_last
from tidelog.schema import DEFAULT_SPEC, EventSpec


def play_sessions(reconciled: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions from logins to logouts: character_id, started_at, ended_at, seconds and events.

    Every second with a login starts a session. The first later logout ends
    it, if it comes no later than the next login; otherwise the logout was
    lost and ``ended_at`` is null. Events count from the start up to the end,
    or up to the next login where the end is unknown.
    """
    who, time = spec.character_column, spec.time_column
    is_login, is_logout = (F.when(F.col("event_name") == name, F.col(time)) for name in ("PlayerLogin", "PlayerLogout"))
    seconds = (
        reconciled.where(F.col(who).isNotNull() & F.col(time).isNotNull())
        .groupBy(who, time)
        .agg(F.sum(REPEATED).alias("events"), F.max(is_login).alias("login"), F.max(is_logout).alias("logout"))
    )
    placed = with_last(with_last(seconds, [who], time, "login", "login_before"), [who], time, "logout", "logout_before")
    started = F.coalesce("login", "login_before")
    over = F.coalesce(F.greatest("logout", "logout_before") > started, F.lit(False))
    # A logout belongs to the session before it, also in the second of the next login.
    of_second = F.struct(started.alias("started"), F.when(~over, F.col("events")).alias("events"), F.when(F.col("login").isNull(), F.col("logout")).alias("ended"))
    of_logout = F.struct(F.col("login_before").alias("started"), F.lit(None).cast("long").alias("events"), F.col("logout").alias("ended"))
    both = F.col("login").isNotNull() & F.col("logout").isNotNull()
    parts = placed.select(who, F.inline(F.when(both, F.array(of_second, of_logout)).otherwise(F.array(of_second))))
    sessions = parts.where("started is not null").groupBy(who, "started").agg(F.min("ended").alias("ended"), F.sum("events").alias("events"))
    return sessions.select(
        who,
        F.timestamp_seconds("started").alias("started_at"),
        F.timestamp_seconds("ended").alias("ended_at"),
        (F.col("ended") - F.col("started")).cast("bigint").alias("seconds"),
        F.col("events").cast("bigint").alias("events"),
    )


def combat_record(reconciled: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per character: kills, headshots, deaths and longest_spree, the most kills without dying in between.

    Ids that are null or 0 are no characters. Killing oneself is a death but
    no kill. Kills in the second of one's own death come before it. Kills are
    added up for each stretch between two deaths, so a busy character's
    stretches are spread over tasks.
    """
    time, count = spec.time_column, F.col(REPEATED)
    victim, killer = (F.nullif(F.col(c), F.lit(0)) for c in (spec.character_column, "attacker_character_id"))
    kill = killer.isNotNull() & ~killer.eqNullSafe(victim)
    none = F.lit(0).cast("long")
    headshot = F.when(F.col("is_headshot"), count).otherwise(none)

    def side(who, kills, headshots, deaths):
        return F.struct(who.alias("character_id"), kills.alias("kills"), headshots.alias("headshots"), deaths.alias("deaths"))

    sides = F.array(side(victim, none, none, count), side(F.when(kill, killer), count, headshot, none))
    seconds = (
        reconciled.where((F.col("event_name") == "Death") & F.col(time).isNotNull())
        .select(F.col(time).alias("time"), F.inline(sides))
        .where("character_id is not null")
        .groupBy("character_id", "time")
        .agg(*[F.sum(c).alias(c) for c in ("kills", "headshots", "deaths")])
    )
    died = seconds.withColumn("died", F.when(F.col("deaths") > 0, F.col("time")))
    stretches = with_last(died, ["character_id"], "time", "died", "died_before").groupBy("character_id", "died_before")
    totals = ("kills", "headshots", "deaths")
    per_stretch = stretches.agg(*[F.sum(c).alias(c) for c in totals])
    return per_stretch.groupBy("character_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in totals], F.max("kills").cast("bigint").alias("longest_spree"))


def retention(log: DataFrame, history: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per first_day and later day: characters first seen on the one and active on the other, and their share.

    A character's active days are one set, merged from the log's admitted
    events and the compacted ``history``; copies and repeats don't matter, so
    nothing has to be reconciled first.
    """
    who = spec.character_column
    logged = late_event_admission(log, spec).select(who, date_from_epoch(F.col(spec.time_column)).alias("date"))
    active = logged.union(history.select(who, "date")).where(F.col(who).isNotNull() & F.col("date").isNotNull())
    days = active.distinct().groupBy(who).agg(F.collect_set("date").alias("days"))
    cohorts = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day")).groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("characters"))
    newcomers = F.max(F.when(F.col("day") == F.col("first_day"), F.col("characters"))).over(Window.partitionBy("first_day"))
    return cohorts.select("first_day", "day", "characters", (F.col("characters") / newcomers).alias("share"))
