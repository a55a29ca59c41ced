WITH records(table_name, record_key, name, flagged) AS (
    SELECT 'claims', claim_id, claimant_name, amount_claimed > 10000 FROM claims
    UNION ALL SELECT 'policies', policy_number, policy_holder, NULL FROM policies
    UNION ALL SELECT 'adverse_events', event_id, NULL, severity = 'severe' FROM adverse_events
    UNION ALL SELECT 'drugs', ndc_code, NULL, NULL FROM drugs
    UNION ALL
    SELECT target_table, row_key,
           CASE target_table WHEN 'claims' THEN row_json ->> 'claimant_name'
                             WHEN 'policies' THEN row_json ->> 'policy_holder' END,
           CASE target_table
               WHEN 'claims' THEN CAST(row_json ->> 'amount_claimed' AS DECIMAL(12, 2)) > 10000
               WHEN 'adverse_events' THEN (row_json ->> 'severity') = 'severe' END
    FROM {{plans/valid_load_rows}}
    WHERE is_new
)
SELECT table_name, record_key, left(sha256(name), 12) AS masked_name, flagged,
       if(table_name IN ('claims', 'policies'), 'insurance', 'pharma') || '-transform' AS job_name,
       'SUCCEEDED' AS run_state
FROM records
