WITH latest AS (
    SELECT event_id, severity, lower(trim(drug_name, ' ')) AS drug, concomitant_medications
    FROM {{sources/event_records}}
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY received_at DESC, file_id DESC, record_pos DESC) = 1
), taken AS (
    SELECT DISTINCT event_id, severity, drug,
           lower(trim(unnest(concomitant_medications), ' ')) AS comedication
    FROM latest
), totals AS (
    SELECT drug, count(*) AS n FROM latest GROUP BY drug
)
SELECT drug, comedication, count(*) AS reports,
       count(*) FILTER (severity = 'severe') AS severe_reports, count(*) / min(n) AS share_of_drug
FROM taken JOIN totals USING (drug)
WHERE drug <> '' AND comedication NOT IN ('', drug)
GROUP BY drug, comedication
