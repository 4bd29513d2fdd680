-- Sessions from each login second to the first later logout that comes no later than the next login.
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
logins AS (
  SELECT DISTINCT character_id, "timestamp" AS started FROM reconciled
  WHERE character_id IS NOT NULL AND event_name = 'PlayerLogin'
),
following AS (
  SELECT *, lead(started) OVER (PARTITION BY character_id ORDER BY started) AS next_login FROM logins
),
sessions AS (
  SELECT f.*, (SELECT min(r."timestamp") FROM reconciled r
               WHERE r.character_id = f.character_id AND r.event_name = 'PlayerLogout'
                 AND r."timestamp" > f.started AND (f.next_login IS NULL OR r."timestamp" <= f.next_login)) AS ended
  FROM following f
)
SELECT s.character_id, make_timestamp(s.started::BIGINT * 1000000) AS started_at,
       make_timestamp(s.ended::BIGINT * 1000000) AS ended_at, CAST(s.ended - s.started AS BIGINT) AS seconds,
       CAST(sum(r._repeated) AS BIGINT) AS events
FROM sessions s JOIN reconciled r ON r.character_id = s.character_id AND r."timestamp" >= s.started
  AND (coalesce(s.ended, s.next_login) IS NULL OR r."timestamp" < coalesce(s.ended, s.next_login))
GROUP BY ALL
