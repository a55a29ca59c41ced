SELECT claim_id, c.policy_number, left(sha256(claimant_name), 12) AS claimant_mask,
       p.policy_number IS NOT NULL AS policy_found, policy_type,
       claim_date BETWEEN start_date AND end_date AS in_term,
       amount_claimed > coverage_limit AS over_limit,
       claimant_mask = left(sha256(policy_holder), 12) AS claimant_is_holder
FROM claims c LEFT JOIN policies p ON c.policy_number = p.policy_number
