WITH events AS (
    SELECT record ->> 'event_id' AS event_id, file_id, record_pos,
           CASE WHEN regexp_full_match(record ->> 'report_date', '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(record ->> 'report_date' AS DATE) END AS report_date,
           record ->> 'drug_name' AS drug_name,
           record ->> 'severity' AS severity,
           record ->> 'outcome' AS outcome,
           if(json_exists(record, '$.country'), record ->> 'country', 'US') AS country
    FROM {{sources/feed_records}}
    WHERE feed = 'event_feed'
)
SELECT *
FROM events ANTI JOIN adverse_events USING (event_id)
WHERE event_id IS NOT NULL AND drug_name IS NOT NULL AND severity IS NOT NULL
  AND year(report_date) > 0
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id, record_pos) = 1
