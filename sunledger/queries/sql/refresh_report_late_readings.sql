-- uses: compliance_report
WITH marked AS (
    SELECT *, received_at >= date_trunc('month', measured_on) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS late FROM telemetry
), late_counts AS (
    SELECT system_id, year(measured_on) AS year, month(measured_on) AS month, count(*) FILTER (late) AS late_readings
    FROM marked GROUP BY ALL
), first_edition AS (
    WITH telemetry AS (SELECT * FROM marked WHERE NOT late)
    SELECT * FROM ${compliance_report}
)
SELECT r.system_id, r.year, r.month, r.uptime_pct, r.energy_actual_kwh, r.overall_status, r.fleet_risk_score,
       late_readings, f.overall_status AS first_status, f.fleet_risk_score AS first_score,
       CASE WHEN first_score IS NULL THEN 'inserted' WHEN late_readings > 0 THEN 'restated' ELSE 'kept' END AS action
FROM compliance_report AS r JOIN late_counts USING (system_id, year, month)
LEFT JOIN first_edition AS f USING (system_id, year, month)
