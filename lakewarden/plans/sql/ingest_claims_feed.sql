-- Amounts are added as decimals of four places, so that the order of rows plays no role.
WITH records AS (
    SELECT *, coalesce(amount_claimed, 0)::DECIMAL(18, 4) AS amount FROM {{sources/claim_records}}
)
SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS label, count(*) AS records,
       coalesce(sum(amount), 0)::DOUBLE AS exposure
FROM records
UNION ALL
SELECT 'status', status, count(*), sum(amount)::DOUBLE FROM records GROUP BY status
UNION ALL
SELECT 'claim_type', claim_type, count(*), sum(amount)::DOUBLE FROM records GROUP BY claim_type
