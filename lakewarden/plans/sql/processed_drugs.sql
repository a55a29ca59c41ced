-- Without processed_at, which is the time of the run. DuckDB's upper() would keep ß one letter.
SELECT * REPLACE (upper(replace(drug_name, 'ß', 'ss')) AS drug_name,
                  lower(drug_class) AS drug_class),
       false AS pii_masked
FROM drugs
