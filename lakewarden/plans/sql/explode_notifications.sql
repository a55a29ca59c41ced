WITH lists AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.Records[*]') END AS records
    FROM notifications
), listed AS (
    SELECT *, generate_subscripts(records, 1) - 1 AS place, unnest(records) AS record FROM lists
)
SELECT notification_id, sent_at, CAST(place AS INTEGER) AS record_pos,
       record ->> '$.s3.bucket.name' AS bucket_name, record ->> '$.s3.object.key' AS object_key
FROM listed
