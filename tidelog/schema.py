"""The event specification: the fixed wide event schema and the job defaults.

Every job in the package takes its column list, grouping key, sort key and
health thresholds from here, so batch, streaming and compaction code agree on
one definition of an event.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 42 payload fields of a game event, in schema order, with their Spark
# types. Every field is nullable; which ones are set depends on the event kind.
EVENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("achievement_id", T.IntegerType()),
    ("amount", T.IntegerType()),
    ("attacker_character_id", T.LongType()),
    ("attacker_fire_mode_id", T.IntegerType()),
    ("attacker_loadout_id", T.IntegerType()),
    ("attacker_vehicle_id", T.IntegerType()),
    ("attacker_weapon_id", T.IntegerType()),
    ("battle_rank", T.IntegerType()),
    ("character_id", T.LongType()),
    ("character_loadout_id", T.IntegerType()),
    ("context", T.StringType()),
    ("duration_held", T.IntegerType()),
    ("event_name", T.StringType()),
    ("experience_bonus", T.FloatType()),
    ("experience_id", T.IntegerType()),
    ("facility_id", T.IntegerType()),
    ("faction_id", T.IntegerType()),
    ("faction_nc", T.FloatType()),
    ("faction_tr", T.FloatType()),
    ("faction_vs", T.FloatType()),
    ("instance_id", T.IntegerType()),
    ("is_headshot", T.BooleanType()),
    ("item_count", T.IntegerType()),
    ("item_id", T.IntegerType()),
    ("loadout_id", T.IntegerType()),
    ("metagame_event_id", T.IntegerType()),
    ("metagame_event_state", T.IntegerType()),
    ("metagame_event_state_name", T.StringType()),
    ("nc_population", T.IntegerType()),
    ("new_faction_id", T.IntegerType()),
    ("old_faction_id", T.IntegerType()),
    ("other_id", T.LongType()),
    ("outfit_id", T.LongType()),
    ("previous_faction", T.IntegerType()),
    ("skill_id", T.IntegerType()),
    ("timestamp", T.IntegerType()),
    ("tr_population", T.IntegerType()),
    ("triggering_faction", T.IntegerType()),
    ("vehicle_id", T.IntegerType()),
    ("vs_population", T.IntegerType()),
    ("world_id", T.IntegerType()),
    ("zone_id", T.IntegerType()),
)

EVENT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in EVENT_FIELDS)

# Arrival-time lineage of a logged row, recovered from the log folder names.
LINEAGE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("log_date", T.DateType()),
    ("log_hour", T.IntegerType()),
    ("log_source", T.StringType()),
    ("log_batch_id", T.LongType()),
)
LINEAGE_COLUMNS: tuple[str, ...] = tuple(name for name, _ in LINEAGE_FIELDS)

# Worlds whose silence marks the feed as unhealthy, when no worlds table is given.
DEFAULT_EXPECTED_WORLDS: tuple[int, ...] = (1, 10, 13, 17)

# Folder-name order of the arrival-time log and of the compacted table.
LOG_PARTITION_COLUMNS: tuple[str, ...] = ("log_date", "log_hour", "log_source", "log_batch_id")
COMPACTED_PARTITION_COLUMNS: tuple[str, ...] = ("world_id", "date")


@dataclass(frozen=True)
class EventSpec:
    """Names and thresholds shared by every job.

    ``fields`` is the typed event schema; ``time_column`` holds epoch seconds
    (UTC) and decides the event day; ``shard_column`` is the world a row
    belongs to.  A feed batch is bad when it has no heartbeat or when at least
    ``missing_worlds_limit`` expected worlds sent nothing; ``bad_streak_limit``
    bad batches in a row stop a logger run.
    """

    fields: tuple[tuple[str, T.DataType], ...] = EVENT_FIELDS
    time_column: str = "timestamp"
    shard_column: str = "world_id"
    character_column: str = "character_id"
    expected_worlds: tuple[int, ...] = DEFAULT_EXPECTED_WORLDS
    missing_worlds_limit: int = 2
    bad_streak_limit: int = 5
    batch_seconds: int = 60
    sort_columns: tuple[str, ...] = ("world_id", "date", "character_id", "timestamp")
    compacted_partitions: tuple[str, ...] = field(default=COMPACTED_PARTITION_COLUMNS)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields)

    def event_struct(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.fields])

    def log_struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, t, True) for n, t in self.fields]
            + [T.StructField(n, t, True) for n, t in LINEAGE_FIELDS]
        )

    def text_payload_struct(self) -> T.StructType:
        """The wire form of a payload: every field as text."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n, _ in self.fields])


DEFAULT_SPEC = EventSpec()
