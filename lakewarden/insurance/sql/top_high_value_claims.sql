SELECT claim_type, CAST(year(claim_date) AS INTEGER) AS claim_year,
       CAST(row_number() OVER (PARTITION BY claim_type, year(claim_date)
                               ORDER BY amount_claimed DESC, claim_id) AS INTEGER) AS amount_rank,
       claim_id, amount_claimed, left(sha256(claimant_name), 12) AS claimant_mask
FROM claims
WHERE amount_claimed > 10000
QUALIFY amount_rank <= 10
