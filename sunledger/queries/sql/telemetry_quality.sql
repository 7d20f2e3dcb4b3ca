SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month, count(*) AS reading_count,
       count(*) - count(DISTINCT measured_on) AS repeated_rows,
       count(*) FILTER (ac_power IS NULL) AS null_power,
       count(*) FILTER (ac_power < 0) AS negative_power,
       count(*) FILTER (ac_power > dc_capacity_kw) AS over_capacity,
       count(*) FILTER (poa_irradiance < 0 OR poa_irradiance > 1500) AS bad_irradiance,
       count(*) FILTER (has_error_code AND inverter_error_code IS NULL) AS blank_codes,
       count(*) FILTER (NOT has_error_code) AS assumed_online,
       count(*) FILTER (received_at > measured_on + INTERVAL 48 HOUR) AS late_rows
FROM telemetry LEFT JOIN systems USING (system_id)
GROUP BY ALL
