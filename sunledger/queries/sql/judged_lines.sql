-- uses: logger_files, logger_cells
-- A row per data line with its reading, and the reason if it is rejected.
SELECT *, CASE WHEN NOT has_time THEN 'no_time_column' WHEN coalesce(time_text, '') = '' THEN 'missing_time'
               WHEN measured_on IS NULL THEN 'bad_time' WHEN system_id IS NULL THEN 'no_system_id' END AS reason
FROM (
    SELECT lines.*, system_folder, folder_id, delivered_at,
           coalesce(TRY_CAST(regexp_extract(id_text, '^[+-]?\d+$') AS BIGINT), folder_id) AS system_id,
           TRY_CAST(regexp_extract(time_text, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$')
                    AS TIMESTAMP) AS measured_on,
           CASE WHEN NOT has_code OR inverter_error_code = 0 THEN 'online' ELSE 'offline' END AS status
    FROM (
        SELECT file_path, line_no, line_text,
               bool_or(sensor_name = 'measured_on') AS has_time,
               bool_or(sensor_name = 'inverter_error_code') AS has_code,
               max(cell) FILTER (sensor_name = 'measured_on') AS time_text,
               max(cell) FILTER (sensor_name = 'system_id') AS id_text,
               max(number) FILTER (sensor_name = 'ac_power') AS ac_power,
               max(number) FILTER (sensor_name = 'poa_irradiance') AS poa_irradiance,
               max(number) FILTER (sensor_name = 'inverter_error_code') AS inverter_error_code
        FROM logger_cells GROUP BY ALL
    ) AS lines JOIN logger_files USING (file_path)
)
