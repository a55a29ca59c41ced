WITH feed AS (
    SELECT * FROM {{sources/claim_records}}
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY received_at DESC, file_id DESC, record_pos DESC) = 1
)
SELECT coalesce(f.claim_id, c.claim_id) AS claim_id,
       CASE WHEN c.claim_id IS NULL THEN 'feed_only'
            WHEN f.claim_id IS NULL THEN 'table_only'
            WHEN f.status = c.status AND abs(f.amount_claimed - c.amount_claimed) < 0.005
                THEN 'same'
            ELSE 'differs' END AS finding,
       f.status AS feed_status, c.status AS table_status,
       f.amount_claimed AS feed_amount, c.amount_claimed AS table_amount
FROM feed f FULL JOIN claims c ON f.claim_id = c.claim_id
