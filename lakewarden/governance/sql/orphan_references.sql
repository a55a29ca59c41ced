WITH used(table_name, code) AS (
    SELECT 'claims', policy_number FROM claims
    UNION ALL SELECT 'adverse_events', ndc_code FROM adverse_events WHERE ndc_code IS NOT NULL
), known(table_name, code) AS (
    SELECT 'claims', policy_number FROM policies
    UNION ALL SELECT 'adverse_events', ndc_code FROM drugs
), missing AS (
    SELECT table_name, code AS missing_key, count(*) AS orphan_rows
    FROM used ANTI JOIN known USING (table_name, code)
    GROUP BY ALL
)
SELECT m.*, min(k.code) AS likely_key
FROM missing m
LEFT JOIN known k
    ON k.table_name = m.table_name AND lower(trim(k.code, ' ')) = lower(trim(missing_key, ' '))
GROUP BY ALL
