-- Without processed_at, which is the time of the run.
SELECT * REPLACE (left(sha256(policy_holder), 12) AS policy_holder,
                  CAST(premium_amount AS DOUBLE) AS premium_amount,
                  CAST(coverage_limit AS DOUBLE) AS coverage_limit),
       end_date - start_date AS policy_duration_days,
       true AS pii_masked
FROM policies
