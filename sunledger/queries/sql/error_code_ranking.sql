-- uses: readings
SELECT row_number() OVER w::INT AS row_no, *, offline_readings / sum(offline_readings) OVER () AS share,
       sum(offline_readings) OVER w / sum(offline_readings) OVER () AS cumulative_share
FROM (
    SELECT inverter_error_code, count(*) AS offline_readings, count(DISTINCT system_id) AS system_count
    FROM readings WHERE offline GROUP BY ALL
)
WINDOW w AS (ORDER BY offline_readings DESC, inverter_error_code NULLS LAST)
