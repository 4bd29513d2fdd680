-- Each feed message in its run's batch: k = floor((received - start) / length) + 1, to the microsecond.
WITH reg AS (SELECT DISTINCT log_source, started_at, stopped_at, batch_seconds FROM logger_runs)
SELECT m.message_id, m.log_source,
       (epoch_us(m.received_at) - epoch_us(r.started_at)) // (CAST(r.batch_seconds AS BIGINT) * 1000000) + 1 AS log_batch_id,
       make_timestamp(epoch_us(r.started_at)
         + ((epoch_us(m.received_at) - epoch_us(r.started_at)) // (CAST(r.batch_seconds AS BIGINT) * 1000000) + 1)
           * CAST(r.batch_seconds AS BIGINT) * 1000000) AS batch_time,
       m.value
FROM feed_messages m JOIN reg r USING (log_source)
WHERE m.received_at >= r.started_at AND (r.stopped_at IS NULL OR m.received_at < r.stopped_at)
