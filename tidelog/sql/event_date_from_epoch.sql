-- Each distinct non-null event time with its UTC date as yyyy-MM-dd text.
SELECT DISTINCT "timestamp", strftime(DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER), '%Y-%m-%d') AS date
FROM event_log WHERE "timestamp" IS NOT NULL
