SELECT * FROM {{plans/row_violations}}
UNION ALL
SELECT load_seq, key_column, 'duplicate_key', target_table
FROM {{plans/valid_load_rows}}
WHERE NOT is_new
