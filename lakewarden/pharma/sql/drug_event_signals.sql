WITH pairs AS (
    SELECT lower(trim(drug_name, ' ')) AS drug, adverse_event_type, count(*) AS a
    FROM adverse_events
    WHERE adverse_event_type IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT *, sum(a) OVER (PARTITION BY drug) - a AS b,
           sum(a) OVER (PARTITION BY adverse_event_type) - a AS c,
           sum(a) OVER () - a - b - c AS d
    FROM pairs
)
SELECT drug, adverse_event_type, a AS reports,
       CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
       CASE WHEN c > 0
            THEN prr * exp(-1.96 * sqrt(1 / a - 1 / (a + b) + 1 / c - 1 / (c + d))) END AS prr_low,
       coalesce(prr_low > 1, false) AS is_signal
FROM cells
WHERE a >= 3
