WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, epoch_ms(ts_ms))
                  - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM stage_logs)
)
SELECT stage, window_start, count(*) AS log_events,
       count(*) FILTER (starts_with(message, '[ERROR]')) AS error_events,
       error_events / log_events AS error_rate
FROM placed
GROUP BY stage, window_start
