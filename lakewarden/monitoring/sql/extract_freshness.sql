WITH extracts AS (
    SELECT * FROM audit_runs
    WHERE starts_with(pipeline_name, 'rds_extract_') AND started_at IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (
                  PARTITION BY pipeline_name ORDER BY started_at) AS gap
    FROM extracts
    WHERE status = 'success'
), newest AS (
    SELECT pipeline_name, started_at AS last_success_at, records_extracted::BIGINT AS last_records,
           max(gap) OVER (PARTITION BY pipeline_name) / 1e6 AS longest_gap_seconds
    FROM gaps
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT pipeline_name, count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'failed') AS failures, last_success_at, last_records,
       count(*) FILTER (status = 'failed' AND coalesce(started_at > last_success_at, true))
           AS failures_since,
       longest_gap_seconds
FROM extracts LEFT JOIN newest USING (pipeline_name)
GROUP BY pipeline_name, last_success_at, last_records, longest_gap_seconds
