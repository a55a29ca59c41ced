SELECT 'claims' AS table_name, claim_id AS record_key,
       left(sha256('example-salt' || claimant_name), 32) AS name_mask,
       left(sha256('example-salt' || ssn_last4), 32) AS ssn_mask
FROM claims
UNION ALL
SELECT 'policies', policy_number, left(sha256('example-salt' || policy_holder), 32), NULL
FROM policies
