WITH summed AS (
    SELECT claim_id, policy_number, claim_date, coverage_limit,
           CAST(sum(amount_approved) OVER (PARTITION BY policy_number ORDER BY claim_date, claim_id)
                AS DECIMAL(22, 2)) AS approved_so_far,
           approved_so_far > coverage_limit AS is_over
    FROM claims JOIN policies USING (policy_number)
    WHERE amount_approved IS NOT NULL
)
SELECT claim_id, policy_number, approved_so_far, coverage_limit - approved_so_far AS limit_left,
       is_over AND row_number() OVER (
           PARTITION BY policy_number, is_over ORDER BY claim_date, claim_id) = 1 AS first_breach
FROM summed
