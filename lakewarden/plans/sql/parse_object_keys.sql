SELECT object_key, domain, table_name,
       CASE WHEN NOT starts_with(object_key, 'dev/') THEN 'other_prefix'
            WHEN NOT ends_with(object_key, '.parquet') THEN 'not_parquet'
            WHEN domain NOT IN ('insurance', 'pharma') THEN 'unmapped_domain'
            ELSE 'routed' END AS disposition,
       if(disposition = 'routed', domain || '-transform', NULL) AS job_name
FROM {{sources/object_keys}}
