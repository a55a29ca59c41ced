WITH ranked AS (
    SELECT *, amount_claimed > 10000 AS is_high_value,
           count(*) OVER stratum AS n,
           ceil(n / if(is_high_value, 10, 100)) AS taken,
           row_number() OVER (stratum ORDER BY sha256(claim_id)) AS place
    FROM claims
    WINDOW stratum AS (PARTITION BY claim_type, amount_claimed > 10000)
)
SELECT claim_id, claim_type, is_high_value, amount_claimed,
       left(sha256(claimant_name), 12) AS claimant_mask, n / taken AS weight
FROM ranked
WHERE place <= taken
