-- Why submitted rows are not valid, leaving keys aside. size is a length or a decimal's precision.
WITH declared(target_table, column_name, kind, size, not_null) AS (VALUES
    ('claims', 'claim_id', 'text', 20, true),
    ('claims', 'policy_number', 'text', 20, true),
    ('claims', 'claimant_name', 'text', 100, true),
    ('claims', 'ssn_last4', 'text', 4, true),
    ('claims', 'claim_date', 'date', NULL, true),
    ('claims', 'claim_type', 'text', 50, true),
    ('claims', 'amount_claimed', 'amount', 12, true),
    ('claims', 'amount_approved', 'amount', 12, false),
    ('claims', 'status', 'text', 20, true),
    ('claims', 'adjuster_id', 'text', 10, false),
    ('claims', 'incident_location', 'text', 100, false),
    ('claims', 'medical_expenses', 'amount', 12, false),
    ('claims', 'created_at', 'timestamp', NULL, false),
    ('claims', 'updated_at', 'timestamp', NULL, false),
    ('policies', 'policy_number', 'text', 20, true),
    ('policies', 'policy_holder', 'text', 100, true),
    ('policies', 'policy_type', 'text', 50, true),
    ('policies', 'start_date', 'date', NULL, true),
    ('policies', 'end_date', 'date', NULL, true),
    ('policies', 'premium_amount', 'amount', 10, true),
    ('policies', 'coverage_limit', 'amount', 12, true),
    ('policies', 'status', 'text', 20, true),
    ('policies', 'created_at', 'timestamp', NULL, false),
    ('adverse_events', 'event_id', 'text', 20, true),
    ('adverse_events', 'report_date', 'date', NULL, true),
    ('adverse_events', 'drug_name', 'text', 100, true),
    ('adverse_events', 'ndc_code', 'text', 20, false),
    ('adverse_events', 'patient_age_group', 'text', 10, false),
    ('adverse_events', 'patient_gender', 'text', 1, false),
    ('adverse_events', 'adverse_event_type', 'text', 50, false),
    ('adverse_events', 'severity', 'text', 20, true),
    ('adverse_events', 'outcome', 'text', 30, false),
    ('adverse_events', 'reporter_type', 'text', 30, false),
    ('adverse_events', 'country', 'text', 5, false),
    ('adverse_events', 'created_at', 'timestamp', NULL, false),
    ('drugs', 'ndc_code', 'text', 20, true),
    ('drugs', 'drug_name', 'text', 100, true),
    ('drugs', 'manufacturer', 'text', 100, false),
    ('drugs', 'drug_class', 'text', 50, false),
    ('drugs', 'approval_date', 'date', NULL, false),
    ('drugs', 'status', 'text', 20, false),
    ('drugs', 'created_at', 'timestamp', NULL, false)
), submitted AS (
    SELECT *, CASE WHEN target_table NOT IN (SELECT target_table FROM declared) THEN 'unknown_table'
                   WHEN NOT json_valid(row_json) THEN 'unreadable'
                   WHEN json_type(row_json) <> 'OBJECT' THEN 'unreadable' END AS problem
    FROM load_rows
), cells AS (
    SELECT *, CASE WHEN problem IS NULL THEN row_json ->> column_name END AS text
    FROM submitted JOIN declared USING (target_table)
    WHERE problem IS NULL
), judged AS (
    SELECT load_seq, column_name, CASE
        WHEN text IS NULL THEN if(not_null, 'not_null', NULL)
        WHEN kind = 'text' THEN if(length(text) > size, 'too_long', NULL)
        WHEN kind = 'amount' AND NOT regexp_full_match(text, '-?\d+(\.\d+)?') THEN 'malformed'
        WHEN kind = 'amount'
            THEN if(abs(TRY_CAST(text AS DECIMAL(18, 2))) < 10 ** (size - 2), NULL, 'overflow')
        WHEN starts_with(text, '0000') THEN 'malformed'
        WHEN kind = 'date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
            THEN if(TRY_CAST(text AS DATE) IS NULL, 'malformed', NULL)
        WHEN kind = 'timestamp'
            AND regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
            THEN if(TRY_CAST(text AS TIMESTAMP) IS NULL, 'malformed', NULL)
        ELSE 'malformed' END AS violation, target_table
    FROM cells
    UNION ALL
    SELECT load_seq, '*', problem, target_table FROM submitted
)
SELECT * FROM judged WHERE violation IS NOT NULL
