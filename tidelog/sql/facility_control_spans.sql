-- Holds of facilities: events that name another faction than the one before, each up to the next such event.
WITH admitted AS (
  SELECT * FROM event_log
  WHERE "timestamp" IS NOT NULL
    AND (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)
         OR (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) + 1 AND log_hour = 0))
),
per_source AS (
  SELECT * EXCLUDE (log_date, log_hour, log_batch_id), count(*) AS _repeated
  FROM admitted GROUP BY ALL
),
reconciled AS (
  SELECT * EXCLUDE (log_source, _repeated), CAST(max(_repeated) AS BIGINT) AS _repeated,
         DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date
  FROM per_source GROUP BY ALL
),
named AS (
  SELECT world_id, zone_id, facility_id, "timestamp" AS sec, max(new_faction_id) AS faction_id
  FROM reconciled
  WHERE event_name = 'FacilityControl' AND world_id IS NOT NULL AND zone_id IS NOT NULL
    AND facility_id IS NOT NULL AND new_faction_id IS NOT NULL
  GROUP BY ALL
),
taken AS (
  SELECT * FROM named
  QUALIFY faction_id IS DISTINCT FROM lag(faction_id) OVER (PARTITION BY world_id, zone_id, facility_id ORDER BY sec)
)
SELECT world_id, zone_id, facility_id, faction_id, make_timestamp(sec::BIGINT * 1000000) AS held_from,
       make_timestamp(lead(sec) OVER (PARTITION BY world_id, zone_id, facility_id ORDER BY sec)::BIGINT * 1000000) AS held_until
FROM taken
