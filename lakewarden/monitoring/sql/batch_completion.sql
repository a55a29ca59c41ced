SELECT batch_id, count(*) AS runs,
       count(*) FILTER (run_state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT')) AS ended_runs,
       count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded_runs,
       ended_runs = runs AS done, succeeded_runs = runs AS all_succeeded
FROM job_runs
GROUP BY batch_id
