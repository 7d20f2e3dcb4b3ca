-- uses: ingest_telemetry
WITH telemetry AS (
    SELECT *, status = 'offline' AS has_error_code FROM ingest_telemetry
)
SELECT * FROM ${compliance_report}
