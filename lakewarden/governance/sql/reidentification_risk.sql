SELECT event_id, count(*) OVER alike AS group_size,
       count(DISTINCT adverse_event_type) OVER alike AS distinct_types, group_size < 5 AS at_risk
FROM adverse_events
WINDOW alike AS (
    PARTITION BY patient_age_group, patient_gender, country, drug_name, year(report_date))
