-- Amounts are added as decimals of four places, so that the order of rows plays no role.
SELECT CAST(received_at AS DATE) AS received_date, status, count(*) AS records,
       coalesce(sum(amount_claimed::DECIMAL(18, 4)), 0)::DOUBLE AS exposure,
       count(*) FILTER (amount_claimed > 10000) AS high_value_records
FROM {{sources/claim_records}}
GROUP BY ALL
