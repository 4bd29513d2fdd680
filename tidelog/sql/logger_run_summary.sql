-- Per run found in the registry, the log or the feed: host, lifetime, log rows, batches and messages.
WITH ids AS (
  SELECT log_source FROM logger_runs UNION SELECT log_source FROM event_log UNION SELECT log_source FROM feed_messages
),
reg AS (SELECT DISTINCT log_source, host, started_at, stopped_at FROM logger_runs),
lg AS (
  SELECT log_source, count(*) AS log_rows, min(log_batch_id) AS first_batch, max(log_batch_id) AS last_batch,
         count(DISTINCT log_batch_id) AS batches_with_rows
  FROM event_log GROUP BY log_source
),
fm AS (SELECT log_source, count(*) AS messages FROM feed_messages GROUP BY log_source)
SELECT ids.log_source, host, started_at, stopped_at, coalesce(log_rows, 0) AS log_rows, coalesce(messages, 0) AS messages,
       first_batch, last_batch, coalesce(batches_with_rows, 0) AS batches_with_rows
FROM ids LEFT JOIN reg USING (log_source) LEFT JOIN lg USING (log_source) LEFT JOIN fm USING (log_source)
