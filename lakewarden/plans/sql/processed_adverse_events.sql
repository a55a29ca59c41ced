-- Without processed_at, which is the time of the run.
SELECT *,
       severity = 'severe' AS is_severe,
       outcome IS NOT DISTINCT FROM 'ongoing' AS is_ongoing,
       year(report_date) AS report_year,
       month(report_date) AS report_month,
       false AS pii_masked
FROM adverse_events
