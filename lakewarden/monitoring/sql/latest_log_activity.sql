SELECT stage, log_stream, epoch_ms(ts_ms) AS last_event_at
FROM stage_logs
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY ts_ms DESC, log_stream DESC) = 1
