-- uses: logger_files
-- Every line that is not empty, split into fields.
SELECT file_path, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       [CASE WHEN field ^@ '"' THEN replace(regexp_replace(field[2:], '"$', ''), '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
FROM (
    SELECT file_path, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_path, regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n') AS lines FROM logger_files)
)
WHERE line_text <> ''
