-- Kills, headshots, deaths and the longest killing spree: kills between two deaths, those in a death's second before it.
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
fights AS (
  SELECT "timestamp" AS sec, _repeated AS n, is_headshot, nullif(character_id, 0) AS victim, nullif(attacker_character_id, 0) AS killer
  FROM reconciled WHERE event_name = 'Death'
),
kills AS (SELECT killer AS id, sec, n, is_headshot FROM fights WHERE killer IS NOT NULL AND killer IS DISTINCT FROM victim),
deaths AS (SELECT victim AS id, sec, n FROM fights WHERE victim IS NOT NULL),
sprees AS (
  SELECT k.id, sum(k.n) AS spree
  FROM kills k GROUP BY k.id, (SELECT max(d.sec) FROM deaths d WHERE d.id = k.id AND d.sec < k.sec)
),
characters AS (SELECT id FROM kills UNION SELECT id FROM deaths)
SELECT c.id AS character_id,
       CAST(coalesce((SELECT sum(n) FROM kills WHERE id = c.id), 0) AS BIGINT) AS kills,
       CAST(coalesce((SELECT sum(n) FROM kills WHERE id = c.id AND is_headshot), 0) AS BIGINT) AS headshots,
       CAST(coalesce((SELECT sum(n) FROM deaths WHERE id = c.id), 0) AS BIGINT) AS deaths,
       CAST(coalesce((SELECT max(spree) FROM sprees WHERE id = c.id), 0) AS BIGINT) AS longest_spree
FROM characters c
