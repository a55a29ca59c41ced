WITH counts(source_table, row_count) AS (
    SELECT 'insurance.claims', count(*) FROM claims
    UNION ALL SELECT 'insurance.policies', count(*) FROM policies
    UNION ALL SELECT 'pharma.adverse_events', count(*) FROM adverse_events
    UNION ALL SELECT 'pharma.drugs', count(*) FROM drugs
)
SELECT * FROM counts
UNION ALL
SELECT 'total', CAST(sum(row_count) AS BIGINT) FROM counts
