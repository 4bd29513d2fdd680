-- Per event hour, an estimate of the events that no logger caught, from those that one or two loggers caught.
WITH admitted AS (
  SELECT * FROM event_log
  WHERE "timestamp" IS NOT NULL
    AND (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)
         OR (log_date = DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) + 1 AND log_hour = 0))
),
hosts AS (SELECT DISTINCT log_source, 'host ' || host AS host FROM logger_runs),
events AS (
  SELECT a.* EXCLUDE (log_date, log_hour, log_batch_id, log_source),
         list_sort(list(DISTINCT coalesce(host, 'run ' || a.log_source))) AS loggers
  FROM admitted a LEFT JOIN hosts USING (log_source) GROUP BY ALL
),
hourly AS (SELECT make_timestamp(("timestamp" - "timestamp" % 3600)::BIGINT * 1000000) AS hour, loggers FROM events),
alone AS (SELECT hour, loggers[1] AS logger, count(*) AS n FROM hourly WHERE len(loggers) = 1 GROUP BY ALL),
products AS (SELECT a.hour, sum(a.n * b.n) AS total FROM alone a JOIN alone b ON a.hour = b.hour AND a.logger < b.logger GROUP BY ALL),
counts AS (
  SELECT hour, len(list_distinct(flatten(list(loggers)))) AS loggers, count(*) AS seen, count(*) FILTER (len(loggers) = 2) AS by_two
  FROM hourly GROUP BY ALL
)
SELECT hour, CAST(loggers AS BIGINT) AS loggers, seen,
       CASE WHEN loggers > 1 THEN CAST(coalesce(total, 0) AS DOUBLE) / (by_two + 1) END AS unseen
FROM counts LEFT JOIN products USING (hour)
