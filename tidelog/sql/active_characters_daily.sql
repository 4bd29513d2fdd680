-- Distinct non-null characters per UTC event day and world among admitted rows.
WITH admitted AS (
  SELECT * FROM event_log
  WHERE "timestamp" IS NOT NULL
    AND (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)
         OR (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) + 1 AND log_hour = 0))
)
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date, world_id,
       count(DISTINCT character_id) AS characters
FROM admitted GROUP BY ALL
