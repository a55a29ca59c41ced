SELECT bucket_name, object_key, count(*) AS deliveries,
       count(DISTINCT notification_id) AS announcements,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {{plans/explode_notifications}}
WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL
GROUP BY ALL
