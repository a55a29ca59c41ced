-- Every record of every readable document of both feeds.
WITH documents AS (
    SELECT 'claim_feed' AS feed, * FROM claim_feed
    UNION ALL
    SELECT 'event_feed', * FROM event_feed
), arrays AS (
    SELECT *, CASE WHEN json_valid(json_text) THEN json_extract(json_text, '$[*]') END AS records
    FROM documents
)
SELECT feed, file_id, received_at,
       CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_pos,
       unnest(records) AS record
FROM arrays
WHERE len(list_filter(records, lambda r: json_type(r) = 'OBJECT')) = len(records)
