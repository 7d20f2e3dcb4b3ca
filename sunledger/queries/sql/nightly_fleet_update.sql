-- uses: compliance_report, judged_lines, merge_ticket_updates, refresh_system_catalog
WITH delivered AS (
    SELECT system_id, measured_on, ac_power, poa_irradiance, inverter_error_code, status = 'offline' AS has_error_code
    FROM judged_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY system_id, measured_on ORDER BY delivered_at DESC, file_path DESC, line_no DESC) = 1
), merged AS (
    SELECT * FROM delivered UNION ALL BY NAME SELECT * FROM telemetry ANTI JOIN delivered USING (system_id, measured_on)
), registered AS (
    SELECT * FROM refresh_system_catalog WHERE action = 'inserted' OR system_id IN (SELECT system_id FROM systems)
), updated AS (
    WITH telemetry AS (SELECT * FROM merged), systems AS (SELECT * FROM registered),
         incidents AS (SELECT * FROM merge_ticket_updates)
    SELECT * FROM ${compliance_report}
)
SELECT updated.*, previous.overall_status AS previous_status, previous.fleet_risk_score AS previous_score
FROM updated LEFT JOIN compliance_report AS previous USING (system_id, year, month)
