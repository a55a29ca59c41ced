WITH found(table_name, domain, n, flagged_rows, least_mask) AS (
    SELECT 'claims', 'insurance', count(*), count(*) FILTER (amount_claimed > 10000),
           min(left(sha256(claimant_name), 12))
    FROM claims
    UNION ALL
    SELECT 'policies', 'insurance', count(*), 0, min(left(sha256(policy_holder), 12)) FROM policies
    UNION ALL
    SELECT 'adverse_events', 'pharma', count(*), count(*) FILTER (severity = 'severe'), NULL
    FROM adverse_events
    UNION ALL
    SELECT 'drugs', 'pharma', count(*), 0, NULL FROM drugs
)
SELECT table_name, n AS extracted_rows, n > 0 AS passed,
       if(n > 0, domain || '-transform', NULL) AS job_name,
       n AS processed_rows, flagged_rows, least_mask
FROM found
