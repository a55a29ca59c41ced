WITH records AS {{sources/event_records}}
SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS label, count(*) AS records,
       count(*) FILTER (severity = 'severe') AS severe_records
FROM records
UNION ALL
SELECT 'severity', severity, count(*), count(*) FILTER (severity = 'severe')
FROM records GROUP BY severity
UNION ALL
SELECT 'drug_name', drug_name, count(*), count(*) FILTER (severity = 'severe')
FROM records GROUP BY drug_name
