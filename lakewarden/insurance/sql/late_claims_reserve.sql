WITH reported AS (
    SELECT lower(trim(claim_type, ' ')) AS claim_type, amount_claimed,
           CAST(date_trunc('month', claim_date) AS DATE) AS loss_month,
           date_diff('month', claim_date, DATE '2025-12-31') AS age,
           greatest(date_diff('month', claim_date, CAST(created_at AS DATE)), 0) AS delay
    FROM claims
    WHERE claim_date < DATE '2026-01-01' AND created_at < TIMESTAMP '2026-01-01'
), factors AS (
    SELECT claim_type, k,
           sum(amount_claimed) FILTER (delay <= k) AS earlier,
           sum(amount_claimed) FILTER (delay <= k + 1) AS later,
           if(earlier > 0, CAST(later AS DOUBLE) / CAST(earlier AS DOUBLE), 1) AS factor
    FROM (SELECT *, unnest(range(age)) AS k FROM reported)
    GROUP BY claim_type, k
), months AS (
    SELECT claim_type, loss_month, age, count(*) AS reported_claims,
           CAST(sum(amount_claimed) AS DECIMAL(22, 2)) AS reported_amount
    FROM reported
    GROUP BY ALL
)
SELECT m.claim_type, loss_month, reported_claims, reported_amount,
       coalesce(product(factor), 1) AS development,
       reported_amount * (development - 1) AS unreported_amount
FROM months m
LEFT JOIN factors f ON f.claim_type = m.claim_type AND k >= age
GROUP BY m.claim_type, loss_month, reported_claims, reported_amount
