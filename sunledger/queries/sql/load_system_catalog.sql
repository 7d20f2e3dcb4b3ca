WITH records AS (
    SELECT file_path, generate_subscripts(found, 1) AS record_no,
           regexp_extract_all(',' || unnest(found), ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
    FROM (
        SELECT file_path, regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS found
        FROM catalog_files
    )
), cells AS (
    SELECT file_path, record_no, column_no,
           nullif(CASE WHEN field ^@ '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS cell
    FROM (SELECT *, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field FROM records)
), named AS (
    SELECT file_path, c.record_no, lower(h.cell) AS name, c.cell,
           TRY_CAST(regexp_extract(c.cell, '^ *[+-]?\d+ *$') AS BIGINT) AS whole,
           TRY_CAST(regexp_extract(c.cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)? *$') AS DOUBLE) AS number,
           TRY_CAST(regexp_extract(c.cell, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS moment
    FROM cells AS c JOIN cells AS h USING (file_path, column_no)
    WHERE h.record_no = 1 AND c.record_no > 1
)
SELECT max(whole) FILTER (name = 'system_id') AS system_id,
       max(cell) FILTER (name = 'system_public_name') AS system_public_name,
       max(cell) FILTER (name = 'site_location') AS site_location,
       max(number) FILTER (name = 'dc_capacity_kw') AS dc_capacity_kw,
       max(moment) FILTER (name = 'first_timestamp') AS first_timestamp,
       max(moment) FILTER (name = 'last_timestamp') AS last_timestamp,
       max(number) FILTER (name = 'years') AS years,
       max(cell) FILTER (name = 'qa_status') AS qa_status
FROM named GROUP BY file_path, record_no
HAVING system_id IS NOT NULL
