SELECT event_id, min(event_id) OVER alike AS case_id, count(*) OVER alike AS case_reports,
       count(DISTINCT severity) OVER alike > 1 AS severity_conflict
FROM adverse_events
WHERE trim(narrative, ' ') <> ''
WINDOW alike AS (
    PARTITION BY report_date, patient_age_group, patient_gender, country, adverse_event_type,
                 lower(trim(drug_name, ' ')), lower(trim(narrative, ' ')))
QUALIFY case_reports > 1
