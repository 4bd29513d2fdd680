-- Each compaction request parsed: valid, a repeat of an earlier request, or invalid text.
WITH p AS (
  SELECT request_id, requested_day,
         CASE WHEN regexp_full_match(requested_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND strftime(try_strptime(requested_day, '%Y-%m-%d'), '%Y-%m-%d') = requested_day
              THEN CAST(try_strptime(requested_day, '%Y-%m-%d') AS DATE) END AS day
  FROM compaction_requests
)
SELECT request_id, requested_day, day,
       CASE WHEN day IS NULL THEN 'invalid'
            WHEN request_id = min(request_id) OVER (PARTITION BY day) THEN 'valid'
            ELSE 'repeat' END AS status
FROM p
