-- Distinct events none of whose copies is admitted to its day, with the number of copies.
WITH t AS (
  SELECT * EXCLUDE (log_date, log_hour, log_source, log_batch_id),
         (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)
          OR (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) + 1 AND log_hour = 0)) AS kept
  FROM event_log WHERE "timestamp" IS NOT NULL
)
SELECT * EXCLUDE (n, any_kept), n AS copies FROM (
  SELECT * EXCLUDE (kept), count(*) AS n, bool_or(kept) AS any_kept FROM t GROUP BY ALL
) WHERE NOT any_kept
