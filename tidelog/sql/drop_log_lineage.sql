-- Log rows without batch number, arrival date and hour.
SELECT * EXCLUDE (log_date, log_hour, log_batch_id) FROM event_log
