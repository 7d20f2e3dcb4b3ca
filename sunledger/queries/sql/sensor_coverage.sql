-- uses: judged_lines, logger_cells
SELECT system_id, sensor_name, count(*) AS rows_with_column, max(system_rows) - count(*) AS rows_without_column,
       count(number) AS numeric_values, min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT file_path, line_no, system_id, count(*) OVER (PARTITION BY system_id) AS system_rows
    FROM judged_lines WHERE reason IS NULL
) JOIN logger_cells USING (file_path, line_no)
WHERE sensor_name NOT IN ('measured_on', 'system_id')
GROUP BY ALL
