SELECT load_seq,
       row_json ->> 'claim_id' AS claim_id,
       row_json ->> 'policy_number' AS policy_number,
       row_json ->> 'claimant_name' AS claimant_name,
       row_json ->> 'ssn_last4' AS ssn_last4,
       CAST(row_json ->> 'claim_date' AS DATE) AS claim_date,
       row_json ->> 'claim_type' AS claim_type,
       CAST(row_json ->> 'amount_claimed' AS DECIMAL(12, 2)) AS amount_claimed,
       CAST(row_json ->> 'amount_approved' AS DECIMAL(12, 2)) AS amount_approved,
       row_json ->> 'status' AS status,
       row_json ->> 'adjuster_id' AS adjuster_id,
       row_json ->> 'incident_location' AS incident_location,
       CAST(if(json_exists(row_json, '$.medical_expenses'), row_json ->> 'medical_expenses', '0')
            AS DECIMAL(12, 2)) AS medical_expenses,
       if(json_exists(row_json, '$.created_at'),
          CAST(row_json ->> 'created_at' AS TIMESTAMP), submitted_at) AS created_at,
       if(json_exists(row_json, '$.updated_at'),
          CAST(row_json ->> 'updated_at' AS TIMESTAMP), submitted_at) AS updated_at
FROM {{plans/valid_load_rows}}
WHERE target_table = 'claims'
