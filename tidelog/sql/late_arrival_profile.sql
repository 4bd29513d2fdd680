-- Per UTC event day: rows logged early, on the day, in the grace hour, or too late.
WITH t AS (
  SELECT CAST(floor("timestamp" / 86400) AS INTEGER) AS e, log_date - DATE '1970-01-01' AS l, log_hour
  FROM event_log WHERE "timestamp" IS NOT NULL
)
SELECT DATE '1970-01-01' + e AS date,
       count(*) FILTER (WHERE l < e) AS early,
       count(*) FILTER (WHERE l = e) AS on_day,
       count(*) FILTER (WHERE l = e + 1 AND log_hour = 0) AS grace_hour,
       count(*) FILTER (WHERE NOT (l < e OR l = e OR (l = e + 1 AND log_hour = 0))) AS too_late
FROM t GROUP BY e
