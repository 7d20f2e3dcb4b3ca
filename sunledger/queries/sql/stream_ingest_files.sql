-- uses: ingest_telemetry
SELECT system_id, measured_on::DATE AS reading_date, count(*) AS row_count,
       count(*) FILTER (status = 'online') AS online_rows, sum(ac_power) / 4 AS energy_kwh
FROM ingest_telemetry GROUP BY ALL
