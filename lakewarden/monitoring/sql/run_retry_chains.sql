WITH RECURSIVE attempts AS (
    SELECT run_id, run_state, run_id AS root_run_id, 1 AS attempt
    FROM job_runs
    WHERE previous_run_id IS NULL OR previous_run_id NOT IN (SELECT run_id FROM job_runs)
    UNION ALL
    SELECT r.run_id, r.run_state, root_run_id, attempt + 1
    FROM attempts a JOIN job_runs r ON r.previous_run_id = a.run_id
), chains AS (
    SELECT root_run_id, count(*) AS chain_runs,
           count(*) FILTER (run_state = 'SUCCEEDED') > 0 AS chain_succeeded
    FROM attempts
    GROUP BY root_run_id
)
SELECT run_id, root_run_id, attempt, chain_runs, chain_succeeded
FROM job_runs LEFT JOIN attempts USING (run_id) LEFT JOIN chains USING (root_run_id)
