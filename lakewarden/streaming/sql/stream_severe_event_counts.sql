SELECT manufacturer, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       count(*) AS severe_reports, count(*) FILTER (outcome = 'ongoing') AS ongoing_reports
FROM adverse_events LEFT JOIN drugs USING (ndc_code)
WHERE severity = 'severe'
GROUP BY ALL
