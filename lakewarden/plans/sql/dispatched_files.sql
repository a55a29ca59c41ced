-- Without target_location, which holds the id of the new run.
WITH files AS (
    SELECT DISTINCT *, string_split(object_key, '/')[2] AS domain,
           coalesce(string_split(object_key, '/')[3], 'unknown') AS table_name
    FROM {{plans/explode_notifications}}
)
SELECT notification_id, record_pos, domain || '-transform' AS job_name,
       bucket_name AS source_bucket, object_key AS source_key, domain, table_name, 'dev' AS env,
       'glue_trigger_' || domain || '_' || table_name AS pipeline_name,
       's3://' || bucket_name || '/' || object_key AS source_table, 'triggered' AS status
FROM files
WHERE ends_with(object_key, '.parquet') AND domain IN ('insurance', 'pharma')
