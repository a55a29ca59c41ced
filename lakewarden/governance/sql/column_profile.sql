WITH cells AS (
    SELECT 'claims' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM claims)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'policies', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM policies)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'adverse_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM adverse_events)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'drugs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM drugs)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('claims', 'policies', 'adverse_events', 'drugs')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(text, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN CAST(max(length(text)) AS INTEGER) END AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
