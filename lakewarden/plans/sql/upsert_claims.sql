WITH versions AS (
    SELECT NULL AS load_seq, * FROM claims
    UNION ALL
    SELECT * FROM {{plans/conform_claim_loads}}
)
SELECT * EXCLUDE (load_seq),
       CASE WHEN load_seq IS NULL THEN 'kept'
            WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY claim_id ORDER BY updated_at DESC NULLS LAST, load_seq DESC NULLS LAST) = 1
