SELECT run_id, job_name, run_state, coalesce(error_message, 'No error message') AS error_text,
       coalesce(run_state IN ('SUCCEEDED', 'FAILED', 'STOPPED', 'TIMEOUT'), false) AS ended
FROM job_runs
WHERE 'glue://' || job_name || '/' || run_id IN (
    SELECT target_location FROM audit_runs WHERE status = 'triggered')
