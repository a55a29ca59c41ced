SELECT adjuster_id,
       CASE WHEN days > 365 THEN '366+' WHEN days > 90 THEN '91-365' WHEN days > 30 THEN '31-90'
            ELSE '0-30' END AS age_band,
       count(*) AS open_claims,
       CAST(sum(amount_claimed) AS DECIMAL(22, 2)) AS exposure,
       count(*) FILTER (amount_claimed > 10000) AS high_value_claims,
       CAST(max(days) AS INTEGER) AS oldest_days
FROM (SELECT *, DATE '2026-01-01' - claim_date AS days FROM claims)
WHERE lower(trim(status, ' ')) IN ('submitted', 'in_review')
GROUP BY ALL
