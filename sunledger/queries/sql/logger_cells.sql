-- uses: logger_lines, sensor_header_map
-- A row per data line and kept column, with its text and, if that is one, its number.
SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS number
FROM (
    SELECT file_path, line_no, line_text, sensor_name, trim(fields[column_no], ' ') AS cell
    FROM logger_lines JOIN sensor_header_map USING (file_path)
    WHERE kept AND NOT is_header
)
