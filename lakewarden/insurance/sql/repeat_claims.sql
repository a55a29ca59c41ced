SELECT claim_id, lag(claim_id) OVER alike AS previous_claim_id,
       CAST(claim_date - lag(claim_date) OVER alike AS INTEGER) AS days_apart
FROM claims
WINDOW alike AS (
    PARTITION BY lower(trim(policy_number, ' ')), lower(trim(claimant_name, ' ')),
                 lower(trim(ssn_last4, ' ')), lower(trim(claim_type, ' ')), amount_claimed
    ORDER BY claim_date, claim_id)
QUALIFY days_apart <= 30
