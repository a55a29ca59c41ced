WITH monthly AS (
    SELECT lower(drug_class) AS drug_class, date_trunc('month', report_date) AS first_day,
           count(*) AS reports,
           count(*) FILTER (severity = 'severe') AS severe_reports,
           count(*) FILTER (outcome = 'ongoing') AS ongoing_reports
    FROM adverse_events LEFT JOIN drugs USING (ndc_code)
    GROUP BY 1, 2
)
SELECT m.drug_class, CAST(year(m.first_day) AS INTEGER) AS report_year,
       CAST(month(m.first_day) AS INTEGER) AS report_month,
       m.reports, m.severe_reports, m.ongoing_reports, m.severe_reports / m.reports AS severe_share,
       coalesce(p.reports, 0) AS previous_reports
FROM monthly m
LEFT JOIN monthly p
    ON p.drug_class IS NOT DISTINCT FROM m.drug_class
    AND p.first_day = m.first_day - INTERVAL 1 MONTH
