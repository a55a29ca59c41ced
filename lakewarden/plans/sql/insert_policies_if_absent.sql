SELECT *, CAST(NULL AS BIGINT) AS load_seq FROM policies
UNION ALL
SELECT row_key,
       row_json ->> 'policy_holder',
       row_json ->> 'policy_type',
       CAST(row_json ->> 'start_date' AS DATE),
       CAST(row_json ->> 'end_date' AS DATE),
       CAST(row_json ->> 'premium_amount' AS DECIMAL(10, 2)),
       CAST(row_json ->> 'coverage_limit' AS DECIMAL(12, 2)),
       row_json ->> 'status',
       if(json_exists(row_json, '$.created_at'),
          CAST(row_json ->> 'created_at' AS TIMESTAMP), submitted_at),
       load_seq
FROM {{plans/valid_load_rows}}
WHERE target_table = 'policies' AND is_new
