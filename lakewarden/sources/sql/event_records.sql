-- The typed records of the adverse-event feed.
SELECT file_id, received_at, record_pos,
       record ->> 'event_id' AS event_id,
       record ->> 'report_date' AS report_date,
       record ->> 'drug_name' AS drug_name,
       record ->> 'ndc_code' AS ndc_code,
       record ->> 'patient_age_group' AS patient_age_group,
       record ->> 'patient_gender' AS patient_gender,
       record ->> 'adverse_event_type' AS adverse_event_type,
       record ->> 'severity' AS severity,
       record ->> 'outcome' AS outcome,
       record ->> 'reporter_type' AS reporter_type,
       record ->> 'country' AS country,
       CASE WHEN json_type(record, '$.concomitant_medications') = 'ARRAY'
            THEN record ->> '$.concomitant_medications[*]' END AS concomitant_medications,
       record ->> 'narrative' AS narrative
FROM {{sources/feed_records}}
WHERE feed = 'event_feed'
