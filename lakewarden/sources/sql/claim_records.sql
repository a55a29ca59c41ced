-- The typed records of the claim feed.
SELECT file_id, received_at, record_pos,
       record ->> 'claim_id' AS claim_id,
       record ->> 'policy_number' AS policy_number,
       record ->> 'claimant_name' AS claimant_name,
       record ->> 'ssn_last4' AS ssn_last4,
       record ->> 'claim_date' AS claim_date,
       record ->> 'claim_type' AS claim_type,
       CASE WHEN json_type(record, '$.amount_claimed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(record ->> 'amount_claimed' AS DOUBLE) END AS amount_claimed,
       record ->> 'status' AS status,
       record ->> 'adjuster_id' AS adjuster_id,
       record ->> 'incident_location' AS incident_location,
       CASE WHEN json_type(record, '$.medical_expenses') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(record ->> 'medical_expenses' AS DOUBLE) END AS medical_expenses
FROM {{sources/feed_records}}
WHERE feed = 'claim_feed'
