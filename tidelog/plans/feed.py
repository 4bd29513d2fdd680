"""From recorded feed messages to the typed arrival-time log and its health.

This is the ingest job restated over a recorded feed: each logger run's
messages are cut into its micro-batches, every batch (empty ones included)
is judged healthy or not, and the service events of each batch up to the
run's tripping batch become typed log rows labelled with arrival date,
hour, run and batch number. The streaming ingest in ``tidelog.streaming``
produces exactly the same rows batch by batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.envelope import filter_service_events, parse_envelopes, typed_columns
from tidelog.functions.time import utc_date_of, utc_hour_of
from tidelog.functions.casts import cast_sql
from tidelog.operators.batches import Registry, as_registry, assign_batches, batch_calendar, message_batches
from tidelog.operators.health import judge, trips, until_trip, with_streak
from tidelog.schema import DEFAULT_SPEC, EventSpec


def expected_worlds(worlds: DataFrame | None, spec: EventSpec = DEFAULT_SPEC) -> Column | tuple[int, ...]:
    """World ids marked as expected, as a subquery's value; the specification's defaults without a table."""
    if worlds is None:
        return spec.expected_worlds
    ids = F.sort_array(F.collect_set(F.when(F.col("expected"), F.col("world_id").cast("int"))))
    return worlds.agg(ids.alias("expected")).scalar()


def batched_envelopes(messages: DataFrame, runs: DataFrame | Registry, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Envelopes of every message that falls in a batch, with run, batch and batch time."""
    assigned = assign_batches(messages, as_registry(runs)).select(
        "message_id", "log_source", "log_batch_id", "batch_time", "value"
    )
    return parse_envelopes(assigned, spec)


def batch_facts(messages: DataFrame, runs: DataFrame | Registry, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """One pass over the feed: per (log_source, log_batch_id), messages, heartbeat, events and worlds seen.

    Each message is parsed once and reduced in place to whether it holds a
    heartbeat or an event, and its distinct world ids; the worlds are then exploded so every message
    still counts once (its first world, or its only row when it has none).
    A single grouping, combined map-side, gives the per-batch facts; the
    batch is null for a run's messages outside its batches.
    """
    from tidelog.functions.envelope import EVENT_SERVICE, HEARTBEAT, SERVICE_MESSAGE, envelope_schema
    from tidelog.operators.layout import spread

    dtype = dict(spec.fields)[spec.shard_column]
    world = cast_sql(f"e.payload.`{spec.shard_column}`", dtype)
    per_message = (
        message_batches(spread(messages.select("log_source", "received_at", "value")), runs)
        .select(
            "log_source",
            "log_batch_id",
            F.coalesce(
                F.filter(F.from_json("value", envelope_schema(spec)), lambda e: e.isNotNull()),
                F.array().cast(envelope_schema(spec)),
            ).alias("_envs"),
        )
        .selectExpr(
            "log_source",
            "log_batch_id",
            f"exists(_envs, e -> coalesce(e.type = '{HEARTBEAT}' AND e.service = '{EVENT_SERVICE}', false)) AS _hb",
            f"exists(_envs, e -> coalesce(e.type = '{SERVICE_MESSAGE}' AND e.service = '{EVENT_SERVICE}', false)) AS _event",
            f"array_distinct(filter(transform(_envs, e -> {world}), w -> w IS NOT NULL)) AS _worlds",
        )
    )
    exploded = per_message.select(
        "log_source", "log_batch_id", "_hb", "_event", F.posexplode_outer("_worlds").alias("_pos", "_world")
    )
    return exploded.groupBy("log_source", "log_batch_id").agg(
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.lit(1))).alias("messages"),
        F.max("_hb").alias("has_heartbeat"),
        F.max("_event").alias("has_events"),
        F.array_sort(F.collect_set("_world")).alias("seen_worlds"),
    )


def health_table(
    messages: DataFrame,
    runs: DataFrame | Registry,
    worlds: DataFrame | None = None,
    spec: EventSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per calendar batch: no_heartbeat, worlds, missing, is_bad and streak.

    Also carries batch_time, batch_seconds, messages and has_events (null for
    a batch without messages) for downstream reports. Batches after a trip are still listed here. The feed is read
    once (:func:`batch_facts`) and the small per-batch result is checkpointed
    in the shared checkpoint folder, so its several consumers never re-read
    or re-parse the feed.
    """
    from tidelog.session import cut_lineage

    reg = as_registry(runs)
    facts = cut_lineage(batch_facts(messages, reg, spec))
    calendar = batch_calendar(messages, reg, facts=facts)
    signals = calendar.select("log_source", "log_batch_id", "has_heartbeat", "seen_worlds")
    verdicts = judge(calendar.drop("has_heartbeat", "seen_worlds"), signals, expected_worlds(worlds, spec), spec)
    return with_streak(verdicts)


def log_rows(envelopes: DataFrame, spec: EventSpec = DEFAULT_SPEC, keep_ids: bool = False) -> DataFrame:
    """Typed log rows from batched envelopes: the event columns plus lineage.

    Arrival date and hour are those of the batch time in UTC, not of the
    message's own arrival.
    """
    ids = ["message_id", "position"] if keep_ids else []
    return filter_service_events(envelopes).select(
        *ids,
        *typed_columns(spec),
        utc_date_of(F.col("batch_time")).alias("log_date"),
        utc_hour_of(F.col("batch_time")).alias("log_hour"),
        "log_source",
        F.col("log_batch_id").cast("bigint").alias("log_batch_id"),
    )


@dataclass
class ReplayResult:
    """The replayed log rows, the full health table and the trips."""

    log: DataFrame
    health: DataFrame
    trips: DataFrame


def replay_ingest(
    messages: DataFrame,
    runs: DataFrame | Registry,
    worlds: DataFrame | None = None,
    spec: EventSpec = DEFAULT_SPEC,
    keep_ids: bool = False,
) -> ReplayResult:
    """The ingest over the whole recorded feed in one batch job.

    A run logs every batch up to and including its tripping batch (the first
    whose streak reaches the limit); later batches of that run log nothing.
    The trip table has at most one row per run, so it is broadcast when the
    run registry is proven small.
    """
    reg = as_registry(runs)
    health = health_table(messages, reg, worlds, spec)
    tripped = trips(health, spec)
    rows = until_trip(log_rows(batched_envelopes(messages, reg, spec), spec, keep_ids=keep_ids), reg.hint(tripped))
    return ReplayResult(log=rows, health=health, trips=tripped)


def typed_payload(messages: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Every kept service envelope of the feed with its typed event columns."""
    env = parse_envelopes(messages.select("message_id", "value"), spec)
    return filter_service_events(env).select("message_id", "position", *typed_columns(spec))


def cast_failures(messages: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Per event column: present texts, and those that became null when typed.

    One aggregation computes all counters map-side; the 42-row result is
    then unpivoted.
    """
    env = filter_service_events(parse_envelopes(messages.select("value"), spec))
    typed = typed_columns(spec)
    aggs = []
    for (name, _), cast in zip(spec.fields, typed):
        text = F.col("payload").getField(name)
        aggs.append(F.count(text).alias(f"p_{name}"))
        aggs.append(F.count(F.when(text.isNotNull() & cast.isNull(), F.lit(1))).alias(f"f_{name}"))
    totals = env.agg(*aggs)
    stack = ", ".join(f"'{n}', `p_{n}`, `f_{n}`" for n in spec.columns)
    return totals.selectExpr(f"stack({len(spec.columns)}, {stack}) as (column, present, failures)").select(
        "column", F.col("present").cast("bigint"), F.col("failures").cast("bigint")
    )


def payload_schema_drift(messages: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Payload keys of kept service envelopes that the event schema does not know.

    Only payloads that are JSON objects count; a key repeated inside one
    payload counts once for that envelope.
    """
    env = filter_service_events(parse_envelopes(messages.select("value"), spec, raw_payload=True))
    keys = env.select(F.explode(F.array_distinct(F.map_keys("payload"))).alias("key_name"))
    return (
        keys.where(~F.col("key_name").isin(*spec.columns))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("envelopes"))
    )


def message_mix(messages: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Envelopes per run, UTC arrival day, type and service."""
    env = parse_envelopes(messages.select("log_source", "received_at", "value"), spec)
    return env.groupBy("log_source", utc_date_of(F.col("received_at")).alias("day"), "type", "service").agg(
        F.count(F.lit(1)).alias("envelopes")
    )


def message_shape(value_col: str = "value", spec: EventSpec = DEFAULT_SPEC) -> dict[str, F.Column]:
    """Per-message facts about its envelopes, computed on the parsed array in place.

    ``envelopes``: number of object envelopes; ``all_heartbeats``: every one is
    an event heartbeat; ``any_heartbeat`` / ``any_service``: at least one
    event heartbeat / service event. No explode or regrouping is needed, so
    these cost no shuffle.
    """
    from tidelog.functions.envelope import EVENT_SERVICE, HEARTBEAT, SERVICE_MESSAGE, envelope_schema

    arr = F.filter(F.from_json(F.col(value_col), envelope_schema(spec)), lambda e: e.isNotNull())
    arr = F.coalesce(arr, F.array().cast(envelope_schema(spec)))

    def heartbeat(e):
        return F.coalesce((e["type"] == HEARTBEAT) & (e["service"] == EVENT_SERVICE), F.lit(False))

    def service(e):
        return F.coalesce((e["type"] == SERVICE_MESSAGE) & (e["service"] == EVENT_SERVICE), F.lit(False))

    return {
        "envelopes": F.size(arr),
        "all_heartbeats": F.forall(arr, heartbeat),
        "any_heartbeat": F.exists(arr, heartbeat),
        "any_service": F.exists(arr, service),
    }


def heartbeat_messages(messages: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Messages with at least one event-service heartbeat envelope."""
    from tidelog.operators.layout import spread

    shape = message_shape(spec=spec)
    return spread(messages).where(shape["any_heartbeat"]).select("message_id", "log_source", "received_at")


def is_json(text: F.Column) -> F.Column:
    """Whether a text is exactly one complete JSON value; objects may repeat keys.

    Spark's parser stops behind the first value. So the text is put into an
    object and into an array inside one: no text with something behind its
    value, or with several values, fits into both.
    """

    def fits(before: str, after: str) -> F.Column:
        strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
        parsed = F.from_json(F.concat(F.lit(before), text, F.lit(after)), "one string, _corrupt_record string", strict)
        return text.isNotNull() & parsed["_corrupt_record"].isNull()

    return fits('{"one":', "}") & fits('{"one":[', "]}")


def decode_quarantine(
    messages: DataFrame,
    runs: DataFrame | Registry,
    worlds: DataFrame | None = None,
    spec: EventSpec = DEFAULT_SPEC,
    trip_table: DataFrame | None = None,
) -> DataFrame:
    """Every message that yields no logged row, with the reason it was dropped.

    A message is logged exactly when it falls in a batch, that batch is not
    after its run's trip, and it holds at least one service-event envelope.
    Reasons for the others, first match wins: ``no_batch``, ``after_trip``,
    ``not_json`` (not complete, valid JSON), ``no_envelope`` (JSON null, a
    scalar or an empty array), ``heartbeat`` (all envelopes are event
    heartbeats) and ``other``. Everything is decided row by row; the only
    join is with the per-run registry and trip table, broadcast when the
    registry is proven small.
    """
    from tidelog.operators.layout import spread

    reg = as_registry(runs)
    if trip_table is None:
        trip_table = trips(health_table(messages, reg, worlds, spec), spec)
    per_run = reg.table.join(trip_table.select("log_source", "trip_batch"), "log_source", "left")
    t_us = F.unix_micros("received_at")
    in_window = (t_us >= F.col("_start_us")) & (F.col("_stop_us").isNull() | (t_us < F.col("_stop_us")))
    batch = F.when(F.col("_start_us").isNotNull() & in_window, F.expr("(unix_micros(received_at) - _start_us) div _batch_us") + 1)
    shape = message_shape(spec=spec)
    judged = (
        spread(messages.select("message_id", "log_source", "received_at", "value"))
        .join(reg.hint(per_run), "log_source", "left")
        .select("message_id", "log_source", "value", "trip_batch", batch.alias("log_batch_id"))
    )
    in_batch = F.col("log_batch_id").isNotNull()
    after_trip = F.col("trip_batch").isNotNull() & (F.col("log_batch_id") > F.col("trip_batch"))
    logged = in_batch & ~after_trip & shape["any_service"]
    reason = (
        F.when(~in_batch, "no_batch")
        .when(after_trip, "after_trip")
        .when(~is_json(F.col("value")), "not_json")
        .when(shape["envelopes"] == 0, "no_envelope")
        .when(shape["all_heartbeats"], "heartbeat")
        .otherwise("other")
    )
    return judged.where(~logged).select("message_id", "log_source", reason.alias("reason"))
