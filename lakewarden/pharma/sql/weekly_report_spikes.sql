WITH weekly AS (
    SELECT lower(trim(drug_name, ' ')) AS drug,
           CAST(date_trunc('week', report_date) AS DATE) AS week_start,
           count(*) AS reports, count(*) FILTER (severity = 'severe') AS severe_reports
    FROM adverse_events
    GROUP BY ALL
)
SELECT w.drug, w.week_start, w.reports,
       CAST(coalesce(sum(p.reports), 0) AS BIGINT) AS prior_reports,
       w.severe_reports
FROM weekly w
LEFT JOIN weekly p ON p.drug = w.drug AND w.week_start - p.week_start BETWEEN 1 AND 56
GROUP BY w.drug, w.week_start, w.reports, w.severe_reports
HAVING w.reports >= 3 AND 8 * w.reports >= 3 * prior_reports
