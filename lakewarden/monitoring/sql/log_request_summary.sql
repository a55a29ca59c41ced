SELECT stage, log_stream, regexp_extract(message, 'request=([0-9a-f]*)', 1) AS request_id,
       count(*) AS log_events,
       count(*) FILTER (starts_with(message, '[ERROR]')) AS error_events,
       epoch_ms(min(ts_ms)) AS started_at, max(ts_ms) - min(ts_ms) AS duration_ms,
       bool_or(starts_with(message, 'END ')) AS finished
FROM (SELECT DISTINCT * FROM stage_logs)
WHERE request_id <> ''
GROUP BY ALL
