WITH newest AS (
    SELECT stage, log_stream, seq, ts_ms,
           regexp_replace(message, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS message
    FROM (SELECT DISTINCT * FROM stage_logs)
    QUALIFY row_number() OVER (PARTITION BY stage, log_stream ORDER BY ts_ms DESC, seq DESC) <= 50
)
SELECT * FROM newest WHERE message <> ''
