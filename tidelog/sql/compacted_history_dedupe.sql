-- The compacted table with repeated copies merged: the largest count wins, date from event time.
SELECT * EXCLUDE (_repeated, date, world_id), CAST(max(_repeated) AS BIGINT) AS _repeated, world_id,
       DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date
FROM compacted_history GROUP BY ALL
