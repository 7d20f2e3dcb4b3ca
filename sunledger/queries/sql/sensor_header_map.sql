-- uses: logger_lines
SELECT *, column_no = min(column_no) OVER (PARTITION BY file_path, sensor_name) AS kept
FROM (
    SELECT *, regexp_replace(raw_name, '__[0-9]+$', '') AS sensor_name
    FROM (
        SELECT file_path, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS raw_name
        FROM logger_lines WHERE is_header
    )
)
