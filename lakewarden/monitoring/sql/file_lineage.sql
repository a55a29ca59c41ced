WITH announced AS {{plans/explode_notifications}}, traced AS (
    SELECT object_key, last_modified,
           (SELECT min(sent_at) FROM announced a
            WHERE a.bucket_name = o.bucket_name AND a.object_key = o.object_key) AS notified_at,
           (SELECT min(started_at) FROM audit_runs
            WHERE status = 'triggered'
              AND source_table = 's3://' || o.bucket_name || '/' || o.object_key) AS triggered_at,
           (SELECT count(*) FROM job_runs WHERE source_key = o.object_key) AS runs,
           (SELECT min(completed_on) FROM job_runs
            WHERE source_key = o.object_key AND run_state = 'SUCCEEDED') AS succeeded_at
    FROM raw_objects o
    WHERE starts_with(object_key, 'dev/') AND ends_with(object_key, '.parquet')
)
SELECT * EXCLUDE (last_modified),
       CASE WHEN succeeded_at IS NOT NULL THEN 'processed'
            WHEN runs > 0 THEN 'started'
            WHEN triggered_at IS NOT NULL THEN 'triggered'
            WHEN notified_at IS NOT NULL THEN 'notified'
            ELSE 'landed' END AS reached,
       (epoch_us(succeeded_at) - epoch_us(last_modified)) / 1e6 AS seconds_to_processed
FROM traced
