-- uses: usable_readings
SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month, count(*) AS usable_readings,
       sum(ac_power) / sum(dc_capacity_kw * poa_irradiance / 1000) AS performance_ratio
FROM usable_readings GROUP BY ALL
