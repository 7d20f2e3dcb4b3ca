-- uses: deduplicate_readings, stuck_irradiance_runs, compliance_summary
WITH judged AS (
    SELECT d.*, ac_power = -9999 OR (dc_capacity_kw > 0 AND abs(ac_power) > dc_capacity_kw) AS is_bad_power,
           poa_irradiance < 0 OR poa_irradiance > 1500 OR EXISTS (
               SELECT 1 FROM stuck_irradiance_runs AS s
               WHERE s.system_id = d.system_id AND stuck_value = poa_irradiance
                 AND measured_on BETWEEN started_at AND ended_at) AS is_bad_irradiance
    FROM deduplicate_readings AS d LEFT JOIN systems USING (system_id)
), counted AS (
    SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month,
           sum(copies)::BIGINT AS raw_rows, count(*) AS curated_rows,
           count(*) FILTER (is_bad_power) AS bad_power, count(*) FILTER (is_bad_irradiance) AS bad_irradiance
    FROM judged GROUP BY 1, 2, 3
), curated AS (
    WITH telemetry AS (
        SELECT * REPLACE (if(is_bad_power, NULL, ac_power) AS ac_power,
                          if(is_bad_irradiance, NULL, poa_irradiance) AS poa_irradiance)
        FROM judged
    )
    SELECT m.*, overall_status
    FROM ${monthly_performance} AS m LEFT JOIN ${compliance_summary} USING (system_id, year, month)
)
SELECT counted.*, total_ac_energy_kwh, avg_irradiance, curated.uptime_pct,
       raw.overall_status AS raw_status, curated.overall_status AS curated_status
FROM counted JOIN curated USING (system_id, year, month)
LEFT JOIN compliance_summary AS raw USING (system_id, year, month)
