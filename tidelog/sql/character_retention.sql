-- Of the characters first active on one day, how many were active on another, over the log and the compacted history.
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
active AS (
  SELECT character_id, date FROM reconciled WHERE character_id IS NOT NULL
  UNION
  SELECT character_id, date FROM compacted_history WHERE character_id IS NOT NULL
),
firsts AS (SELECT character_id, min(date) AS first_day FROM active GROUP BY ALL),
sizes AS (SELECT first_day, count(*) AS newcomers FROM firsts GROUP BY ALL),
cohorts AS (SELECT first_day, date AS day, count(*) AS characters FROM active JOIN firsts USING (character_id) GROUP BY ALL)
SELECT first_day, day, characters, characters / newcomers AS share FROM cohorts JOIN sizes USING (first_day)
