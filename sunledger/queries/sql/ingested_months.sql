-- uses: judged_lines, logger_cells
-- What the accepted lines hold for each system and month, over all their sensors.
SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month, count(*) AS row_count,
       count(*) FILTER (status = 'online') AS online_rows, sum(ac_power) / 4 AS energy_kwh,
       sum(numbers)::BIGINT AS numeric_values
FROM judged_lines JOIN (
    SELECT file_path, line_no, count(number) FILTER (sensor_name NOT IN ('measured_on', 'system_id')) AS numbers
    FROM logger_cells GROUP BY ALL
) USING (file_path, line_no)
WHERE reason IS NULL
GROUP BY 1, 2, 3
