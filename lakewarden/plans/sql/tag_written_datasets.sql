WITH datasets(zone_name, data_format, source_table, tags) AS (
    SELECT 'raw', 'parquet', source_table,
           ['classification=sensitive', 'table=' || split_part(source_table, '.', 2),
            'record_count=' || row_count, 'format=parquet', 'ingestion_ts=2026-01-15']
    FROM {{plans/table_row_counts}}
    WHERE source_table <> 'total'
    UNION ALL
    VALUES ('raw', 'json', 'insurance.claims',
            ['classification=sensitive', 'pii=true', 'ingestion_ts=2026-01-15']),
           ('raw', 'json', 'pharma.adverse_events',
            ['classification=sensitive', 'compliance=hipaa-candidate']),
           ('processed', 'json', 'insurance.claims',
            ['classification=internal', 'pii=false', 'pii_masked=true']),
           ('processed', 'json', 'pharma.adverse_events', ['classification=internal'])
)
SELECT zone_name, data_format, split_part(source_table, '.', 2) AS table_name,
       split_part(tag, '=', 1) AS tag_name, split_part(tag, '=', 2) AS tag_value
FROM (SELECT *, unnest(tags || ['env=dev', 'domain=' || split_part(source_table, '.', 1)]) AS tag
      FROM datasets)
