SELECT file_id, record_pos, record ->> 'claim_id' AS claim_id,
       CASE WHEN json_exists(record, '$.claimant_name')
            THEN left(sha256(coalesce(record ->> 'claimant_name', 'None')), 12)
       END AS claimant_name,
       CASE WHEN json_exists(record, '$.ssn_last4')
            THEN left(sha256(coalesce(record ->> 'ssn_last4', 'None')), 12)
       END AS ssn_last4
FROM {{sources/feed_records}}
WHERE feed = 'claim_feed'
