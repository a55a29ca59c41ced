SELECT notification_id, object_key, sent_at, run_id,
       (epoch_us(started_on) - epoch_us(sent_at)) / 1e6 AS wait_seconds
FROM {{plans/explode_notifications}}
LEFT JOIN job_runs
    ON source_key = object_key AND started_on BETWEEN sent_at AND sent_at + INTERVAL 10 MINUTE
WHERE starts_with(object_key, 'dev/') AND ends_with(object_key, '.parquet')
QUALIFY row_number() OVER (PARTITION BY notification_id, object_key ORDER BY started_on, run_id) = 1
