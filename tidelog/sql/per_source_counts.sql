-- Per distinct admitted event and logger run: how many times that run logged it.
WITH admitted AS (
  SELECT * FROM event_log
  WHERE "timestamp" IS NOT NULL
    AND (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)
         OR (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) + 1 AND log_hour = 0))
)
SELECT * EXCLUDE (log_date, log_hour, log_batch_id), CAST(count(*) AS BIGINT) AS _repeated
FROM admitted GROUP BY ALL
