WITH timed AS (
    SELECT *, CASE WHEN run_state = 'SUCCEEDED' AND completed_on >= started_on
                   THEN (epoch_us(completed_on) - epoch_us(started_on)) / 1e6 END AS duration
    FROM job_runs
)
SELECT job_name, CAST(date_trunc('month', started_on) AS DATE) AS month_start, count(*) AS runs,
       count(*) FILTER (run_state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT')) AS ended_runs,
       count(*) FILTER (run_state = 'SUCCEEDED') / nullif(ended_runs, 0) AS success_rate,
       median(duration) AS median_seconds, max(duration) AS max_seconds
FROM timed
GROUP BY 1, 2
