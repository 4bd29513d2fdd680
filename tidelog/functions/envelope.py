"""Parsing raw feed messages into envelopes and typed events.

A feed message is JSON text: one envelope ``{"type", "service", "payload"}``
or an array of them. Parsing is permissive: unknown keys are ignored, missing
keys are null, and a message that is not JSON yields no envelope. A message
damaged after its ``type`` and ``service`` keeps them with a null payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.casts import cast_text
from tidelog.schema import DEFAULT_SPEC, EventSpec

SERVICE_MESSAGE = "serviceMessage"
HEARTBEAT = "heartbeat"
EVENT_SERVICE = "event"


def envelope_schema(spec: EventSpec = DEFAULT_SPEC, raw_payload: bool = False) -> T.ArrayType:
    """Array-of-envelopes schema; an array schema also accepts a single object.

    With ``raw_payload`` the payload is a map of all its keys; one that is no
    object is null.
    """
    payload = T.MapType(T.StringType(), T.StringType()) if raw_payload else spec.text_payload_struct()
    return T.ArrayType(
        T.StructType(
            [
                T.StructField("type", T.StringType()),
                T.StructField("service", T.StringType()),
                T.StructField("payload", payload),
            ]
        )
    )


def parse_envelopes(
    messages: DataFrame,
    spec: EventSpec = DEFAULT_SPEC,
    value_col: str = "value",
    raw_payload: bool = False,
    spread_input: bool = True,
) -> DataFrame:
    """One row per envelope of each message, with its 0-based ``position``.

    Every input column except ``value_col`` is carried along. Messages that
    are not JSON, are a JSON scalar or null, or an empty array, give no row.
    Nor does an array with an element that is neither an object nor null: such
    a message is damaged, and none of it is taken. With ``spread_input`` a scan with
    fewer splits than cores is spread over the cores before parsing.
    """
    from tidelog.operators.layout import spread

    keep = [c for c in messages.columns if c != value_col]
    source = spread(messages) if spread_input else messages
    parsed = source.select(
        *keep,
        F.posexplode(F.from_json(F.col(value_col), envelope_schema(spec, raw_payload))).alias(
            "position", "envelope"
        ),
    )
    return parsed.where(F.col("envelope").isNotNull()).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("envelope.type").alias("type"),
        F.col("envelope.service").alias("service"),
        F.col("envelope.payload").alias("payload"),
    )


def is_service_event(type_col: str = "type", service_col: str = "service") -> Column:
    """Envelopes that carry an event: exact, case-sensitive; nulls are false."""
    type_col, service_col = F.col(type_col), F.col(service_col)
    return F.coalesce((type_col == SERVICE_MESSAGE) & (service_col == EVENT_SERVICE), F.lit(False))


def is_event_heartbeat(type_col: str = "type", service_col: str = "service") -> Column:
    """Heartbeats of the event service: exact, case-sensitive; nulls are false."""
    type_col, service_col = F.col(type_col), F.col(service_col)
    return F.coalesce((type_col == HEARTBEAT) & (service_col == EVENT_SERVICE), F.lit(False))


def filter_service_events(envelopes: DataFrame) -> DataFrame:
    return envelopes.where(is_service_event())


def typed_columns(spec: EventSpec = DEFAULT_SPEC, payload_col: str = "payload") -> list[Column]:
    """The event columns cast from the payload texts; a null payload gives nulls."""
    return [cast_text(f"{payload_col}.`{name}`", dtype).alias(name) for name, dtype in spec.fields]


def payload_world(spec: EventSpec = DEFAULT_SPEC, payload_col: str = "payload") -> Column:
    """The envelope's world id, cast like the typed column; bad values are null."""
    dtype = dict(spec.fields)[spec.shard_column]
    return cast_text(f"{payload_col}.`{spec.shard_column}`", dtype)
