-- Per event day and run: admitted rows seen, the day's reconciled events, and their ratio.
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
seen AS (
  SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date, log_source, count(*) AS seen
  FROM admitted GROUP BY ALL
),
per_day AS (SELECT date, CAST(sum(_repeated) AS BIGINT) AS day_events FROM reconciled GROUP BY ALL)
SELECT seen.date, log_source, seen, day_events, seen / day_events AS coverage
FROM seen JOIN per_day USING (date)
