-- Reconciled events per UTC event-time hour and world.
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
)
SELECT CAST(make_timestamp(CAST((CAST("timestamp" AS BIGINT) - ((CAST("timestamp" AS BIGINT) % 3600 + 3600) % 3600)) * 1000000 AS BIGINT)) AS TIMESTAMP) AS hour,
       world_id, CAST(sum(_repeated) AS BIGINT) AS events
FROM reconciled GROUP BY ALL
