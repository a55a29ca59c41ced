WITH reports AS (
    SELECT event_id, 0 AS release_level, lower(trim(drug_name, ' ')) AS drug,
           CAST(year(report_date) AS INTEGER) AS report_year,
           patient_age_group, patient_gender, country, adverse_event_type, severity, outcome
    FROM adverse_events
), level0 AS (
    SELECT *, count(*) OVER (
        PARTITION BY drug, report_year, patient_age_group, patient_gender, country) AS alike
    FROM reports
), level1 AS (
    SELECT * REPLACE (1 AS release_level, '*' AS country, count(*) OVER (
        PARTITION BY drug, report_year, patient_age_group, patient_gender) AS alike)
    FROM level0 WHERE level0.alike < 5
), level2 AS (
    SELECT * REPLACE (2 AS release_level, '*' AS patient_gender, count(*) OVER (
        PARTITION BY drug, report_year, patient_age_group) AS alike)
    FROM level1 WHERE level1.alike < 5
), level3 AS (
    SELECT * REPLACE (3 AS release_level, '*' AS patient_age_group, count(*) OVER (
        PARTITION BY drug, report_year) AS alike)
    FROM level2 WHERE level2.alike < 5
)
SELECT * EXCLUDE (alike)
FROM (FROM level0 UNION ALL FROM level1 UNION ALL FROM level2 UNION ALL FROM level3)
WHERE alike >= 5
