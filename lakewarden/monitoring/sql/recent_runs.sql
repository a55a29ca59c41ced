SELECT job_name,
       CAST(row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, run_id) AS INTEGER)
           AS recency,
       run_id, run_state, strftime(started_on, '%Y-%m-%d %H:%M:%S') AS started,
       coalesce(left(error_message, 60), '') AS error_start
FROM job_runs
QUALIFY recency <= 3
