SELECT object_key, octet_length(file_bytes) AS size_bytes,
       round_even(octet_length(file_bytes) * 10 / 1024, 0) / 10 AS size_kb
FROM raw_objects
WHERE starts_with(object_key, 'dev/')
