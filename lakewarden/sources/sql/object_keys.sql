-- The raw objects with the parts of their keys.
SELECT *,
       string_split(object_key, '/')[1] AS env,
       coalesce(string_split(object_key, '/')[2], 'unknown') AS domain,
       coalesce(string_split(object_key, '/')[3], 'unknown') AS table_name
FROM raw_objects
