-- Every batch 1..K of every run with feed messages, empty batches included, with its message count.
WITH reg AS (
  SELECT DISTINCT log_source, epoch_us(started_at) AS s, epoch_us(stopped_at) AS e,
         CAST(batch_seconds AS BIGINT) * 1000000 AS b
  FROM logger_runs
),
assigned AS (
  SELECT m.log_source, (epoch_us(m.received_at) - r.s) // r.b + 1 AS k
  FROM feed_messages m JOIN reg r USING (log_source)
  WHERE epoch_us(m.received_at) >= r.s AND (r.e IS NULL OR epoch_us(m.received_at) < r.e)
),
counts AS (SELECT log_source, k, count(*) AS n FROM assigned GROUP BY ALL),
bounds AS (
  SELECT r.log_source, r.s, r.b,
         CASE WHEN r.e IS NOT NULL THEN (CASE WHEN r.e > r.s THEN (r.e - r.s + r.b - 1) // r.b ELSE 0 END)
              ELSE coalesce((SELECT max(k) FROM counts c WHERE c.log_source = r.log_source), 0) END AS kmax
  FROM reg r WHERE r.log_source IN (SELECT log_source FROM feed_messages)
)
SELECT b.log_source, g.k AS log_batch_id, make_timestamp(b.s + g.k * b.b) AS batch_time, coalesce(c.n, 0) AS messages
FROM bounds b, LATERAL generate_series(1, b.kmax) AS g(k)
LEFT JOIN counts c ON c.log_source = b.log_source AND c.k = g.k
WHERE b.kmax >= 1
