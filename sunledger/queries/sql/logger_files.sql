-- The delivered files that lie where ingest looks.
SELECT *, split_part(file_path, '/', 1) AS system_folder,
       TRY_CAST(regexp_extract(file_path, '^system_id=([+-]?\d+)/', 1) AS BIGINT) AS folder_id
FROM telemetry_files
WHERE split_part(file_path, '/', 1) ^@ 'system_id=' AND split_part(file_path, '/', 2) ^@ 'year='
  AND len(string_split(file_path, '/')) > 2 AND suffix(file_path, '.csv')
