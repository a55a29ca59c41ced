WITH months AS (
    SELECT *,
           unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))
               ::DATE AS month_start
    FROM policies
    WHERE end_date >= start_date
), covered AS (
    SELECT *, least(end_date, last_day(month_start)) - greatest(start_date, month_start) + 1 AS days
    FROM months
)
SELECT policy_type, month_start, count(*) AS policies_in_force,
       CAST(sum(days) AS BIGINT) AS covered_days,
       fsum(premium_amount::DOUBLE * days / (end_date - start_date + 1)) AS earned_premium
FROM covered
GROUP BY ALL
