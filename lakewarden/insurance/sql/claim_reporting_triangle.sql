WITH entered AS (
    SELECT CAST(date_trunc('month', claim_date) AS DATE) AS loss_month, amount_claimed,
           greatest(date_diff('month', claim_date, CAST(created_at AS DATE)), 0) AS delay
    FROM claims
    WHERE created_at IS NOT NULL
), grid AS (
    SELECT loss_month, CAST(unnest(range(max(delay) + 1)) AS INTEGER) AS lag_months
    FROM entered
    GROUP BY loss_month
)
SELECT loss_month, lag_months,
       count(*) FILTER (delay = lag_months) AS new_claims,
       count(*) FILTER (delay <= lag_months) AS claims_so_far,
       CAST(sum(if(delay <= lag_months, amount_claimed, 0)) AS DECIMAL(22, 2)) AS claimed_so_far
FROM grid JOIN entered USING (loss_month)
GROUP BY ALL
