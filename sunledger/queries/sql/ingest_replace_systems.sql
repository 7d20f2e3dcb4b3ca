-- uses: readings, ingest_telemetry
SELECT system_id, replaced, count(*) AS row_count, count(*) FILTER (online) AS online_rows,
       min(measured_on) AS first_measured_on, max(measured_on) AS last_measured_on
FROM (
    SELECT system_id, measured_on, status = 'online' AS online, true AS replaced FROM ingest_telemetry
    UNION ALL
    SELECT system_id, measured_on, NOT offline, false FROM readings ANTI JOIN ingest_telemetry USING (system_id)
)
GROUP BY ALL
