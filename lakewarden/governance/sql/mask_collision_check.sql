WITH personal(column_name, text) AS (
    SELECT 'claimant_name', claimant_name FROM claims
    UNION SELECT 'ssn_last4', ssn_last4 FROM claims
    UNION SELECT 'policy_holder', policy_holder FROM policies
    UNION SELECT unnest(['claimant_name', 'ssn_last4', 'policy_holder']), NULL
), masks AS (
    SELECT column_name, mask_length, left(sha256(text), mask_length) AS mask, count(text) AS n
    FROM (SELECT *, unnest([4, 6, 8, 12]) AS mask_length FROM personal)
    GROUP BY ALL
)
SELECT column_name, mask_length, CAST(sum(n) AS BIGINT) AS distinct_values,
       count(mask) AS distinct_masks, CAST(sum(if(n > 1, n, 0)) AS BIGINT) AS colliding_values
FROM masks
GROUP BY ALL
