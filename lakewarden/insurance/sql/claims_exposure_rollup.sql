SELECT CASE grouping(claim_year, claim_type, status)
            WHEN 7 THEN 'all' WHEN 6 THEN 'status' WHEN 5 THEN 'claim_type' WHEN 3 THEN 'month'
            ELSE 'detail' END AS breakdown,
       claim_year, claim_month, claim_type, status,
       count(*) AS claim_count,
       count(*) FILTER (amount_claimed > 10000) AS high_value_claims,
       CAST(coalesce(sum(amount_claimed), 0) AS DECIMAL(22, 2)) AS exposure,
       CAST(coalesce(sum(amount_approved), 0) AS DECIMAL(22, 2)) AS approved_total
FROM (SELECT *, year(claim_date)::INTEGER AS claim_year, month(claim_date)::INTEGER AS claim_month
      FROM claims)
GROUP BY GROUPING SETS (
    (), (status), (claim_type), (claim_year, claim_month),
    (claim_year, claim_month, claim_type, status))
