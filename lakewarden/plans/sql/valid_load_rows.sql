-- The valid submitted rows, and whether each is the first to bring a key that is not stored.
WITH stored(target_table, row_key) AS (
    SELECT 'claims', claim_id FROM claims
    UNION ALL SELECT 'policies', policy_number FROM policies
    UNION ALL SELECT 'adverse_events', event_id FROM adverse_events
    UNION ALL SELECT 'drugs', ndc_code FROM drugs
), valid AS MATERIALIZED (
    SELECT *,
           CASE target_table WHEN 'claims' THEN 'claim_id' WHEN 'policies' THEN 'policy_number'
                WHEN 'adverse_events' THEN 'event_id' ELSE 'ndc_code' END AS key_column,
           row_json ->> key_column AS row_key
    FROM load_rows ANTI JOIN {{plans/row_violations}} USING (load_seq)
)
SELECT valid.*,
       stored.row_key IS NULL
           AND load_seq = min(load_seq) OVER (PARTITION BY target_table, row_key) AS is_new
FROM valid LEFT JOIN stored USING (target_table, row_key)
