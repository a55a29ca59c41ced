WITH stored(table_name, rows_before) AS (
    SELECT 'claims', count(*) FROM claims
    UNION ALL SELECT 'policies', count(*) FROM policies
    UNION ALL SELECT 'adverse_events', count(*) FROM adverse_events
    UNION ALL SELECT 'drugs', count(*) FROM drugs
)
SELECT table_name, rows_before,
       count(l.load_seq) AS submitted,
       count(l.load_seq) - count(v.load_seq) AS rejected,
       count(*) FILTER (NOT is_new) AS skipped,
       count(*) FILTER (is_new) AS inserted,
       rows_before + inserted AS rows_after
FROM stored
LEFT JOIN load_rows l ON l.target_table = table_name
LEFT JOIN {{plans/valid_load_rows}} v ON v.load_seq = l.load_seq
GROUP BY table_name, rows_before
