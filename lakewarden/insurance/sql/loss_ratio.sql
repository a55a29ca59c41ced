WITH premiums AS (
    SELECT policy_type, CAST(year(start_date) AS INTEGER) AS start_year, count(*) AS policy_count,
           CAST(sum(premium_amount) AS DECIMAL(22, 2)) AS premium_total
    FROM policies
    GROUP BY ALL
), losses AS (
    SELECT policy_type, year(start_date) AS start_year, count(claim_id) AS claim_count,
           CAST(coalesce(sum(amount_claimed), 0) AS DECIMAL(22, 2)) AS claimed_total,
           CAST(coalesce(sum(amount_approved), 0) AS DECIMAL(22, 2)) AS approved_total
    FROM policies LEFT JOIN claims USING (policy_number)
    GROUP BY ALL
)
SELECT *, approved_total::DOUBLE / nullif(premium_total, 0)::DOUBLE AS loss_ratio
FROM premiums JOIN losses USING (policy_type, start_year)
