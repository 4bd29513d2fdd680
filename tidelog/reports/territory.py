"""Who held which facility, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.sequence import with_last
from tidelog.schema import DEFAULT_SPEC, EventSpec


def control_spans(reconciled: DataFrame, spec: EventSpec = DEFAULT_SPEC) -> DataFrame:
    """Unbroken holds of facilities: world_id, zone_id, facility_id, faction_id, held_from and held_until.

    A hold lasts until the facility's next event that names another faction;
    the last one has no end. Of several events in one second the highest
    faction id counts. Rows without a world, zone, facility or faction are
    left out.
    """
    facility, time = [spec.shard_column, "zone_id", "facility_id"], spec.time_column
    named = [*facility, "new_faction_id", time]
    events = reconciled.where(F.col("event_name") == "FacilityControl").select(*named).na.drop()
    seconds = events.groupBy(*facility, time).agg(F.max("new_faction_id").alias("faction_id"))
    taken = with_last(seconds, facility, time, "faction_id", "held_by").where(~F.col("faction_id").eqNullSafe(F.col("held_by")))
    spans = with_last(taken.withColumn("at", F.col(time)), facility, time, "at", "until", ahead=True)
    return spans.select(*facility, "faction_id", F.timestamp_seconds(time).alias("held_from"), F.timestamp_seconds("until").alias("held_until"))
