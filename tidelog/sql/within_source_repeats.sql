-- Per run: values logged more than once, extra copies, and extra copies within one batch.
WITH admitted AS (
  SELECT * FROM event_log
  WHERE "timestamp" IS NOT NULL
    AND (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)
         OR (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) + 1 AND log_hour = 0))
),
per_batch AS (
  SELECT * EXCLUDE (log_date, log_hour), count(*) AS n FROM admitted GROUP BY ALL
),
per_value AS (
  SELECT * EXCLUDE (log_batch_id, n), sum(n) AS copies, sum(n - 1) AS same_batch FROM per_batch GROUP BY ALL
)
SELECT log_source, count(*) FILTER (WHERE copies > 1) AS repeated_values,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies, CAST(sum(same_batch) AS BIGINT) AS same_batch_extra
FROM per_value GROUP BY log_source
