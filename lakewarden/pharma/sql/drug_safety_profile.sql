WITH commonest AS (
    SELECT ndc_code, adverse_event_type AS top_event_type
    FROM adverse_events
    WHERE adverse_event_type IS NOT NULL
    GROUP BY ndc_code, adverse_event_type
    QUALIFY row_number() OVER (PARTITION BY ndc_code ORDER BY count(*) DESC, adverse_event_type) = 1
)
SELECT ndc_code, manufacturer, count(event_id) AS reports,
       count(*) FILTER (severity = 'severe') AS severe_reports,
       count(*) FILTER (severity = 'severe' AND outcome = 'ongoing') AS severe_ongoing,
       min(report_date) AS first_report, max(report_date) AS last_report, top_event_type
FROM drugs LEFT JOIN adverse_events USING (ndc_code) LEFT JOIN commonest USING (ndc_code)
GROUP BY ALL
