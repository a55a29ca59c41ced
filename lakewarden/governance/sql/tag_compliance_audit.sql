WITH objects AS (
    SELECT *, ends_with(object_key, '.parquet') AS is_parquet
    FROM {{sources/object_keys}}
    WHERE table_name IN ('claims', 'policies', 'adverse_events', 'drugs')
      AND (ends_with(object_key, '.parquet') OR ends_with(object_key, '.json'))
), demanded(object_key, tag_name, expected_value) AS (
    SELECT object_key, 'env', env FROM objects
    UNION ALL SELECT object_key, 'domain', domain FROM objects
    UNION ALL SELECT object_key, 'classification', 'sensitive' FROM objects
    UNION ALL SELECT object_key, 'table', table_name FROM objects WHERE is_parquet
    UNION ALL SELECT object_key, 'format', 'parquet' FROM objects WHERE is_parquet
    UNION ALL SELECT object_key, 'pii', 'true' FROM objects
              WHERE NOT is_parquet AND table_name = 'claims'
    UNION ALL SELECT object_key, 'compliance', 'hipaa-candidate' FROM objects
              WHERE NOT is_parquet AND table_name = 'adverse_events'
), pieces AS (
    SELECT object_key, unnest(string_split(tagging, '&')) AS piece,
           generate_subscripts(string_split(tagging, '&'), 1) AS place
    FROM objects
), found AS (
    SELECT object_key, split_part(piece, '=', 1) AS tag_name,
           arg_max(substr(piece, strpos(piece, '=') + 1), place) AS found_value
    FROM pieces
    WHERE contains(piece, '=')
    GROUP BY ALL
)
SELECT *
FROM demanded LEFT JOIN found USING (object_key, tag_name)
WHERE found_value IS DISTINCT FROM expected_value
