-- Without processed_at, which is the time of the run.
SELECT * REPLACE (left(sha256(claimant_name), 12) AS claimant_name,
                  left(sha256(ssn_last4), 12) AS ssn_last4,
                  CAST(amount_claimed AS DOUBLE) AS amount_claimed,
                  CAST(medical_expenses AS DOUBLE) AS medical_expenses),
       year(claim_date) AS claim_year,
       month(claim_date) AS claim_month,
       amount_claimed > 10000 AS is_high_value,
       true AS pii_masked
FROM claims
