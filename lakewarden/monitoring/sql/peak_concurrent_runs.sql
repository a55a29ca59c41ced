WITH spans AS (
    SELECT *, coalesce(completed_on, started_on + INTERVAL 10 MINUTE) AS ended_on
    FROM job_runs
    WHERE completed_on IS NULL OR completed_on > started_on
), loads AS (
    SELECT r.run_id, r.job_name, CAST(r.started_on AS DATE) AS run_date, count(*) AS active
    FROM spans r
    JOIN spans o
        ON o.job_name = r.job_name AND o.started_on <= r.started_on AND r.started_on < o.ended_on
    GROUP BY ALL
)
SELECT job_name, run_date, count(*) AS runs_started, max(active) AS peak_runs,
       count(*) FILTER (active > 4) AS starts_over_limit
FROM loads
GROUP BY ALL
