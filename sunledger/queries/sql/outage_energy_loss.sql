-- uses: usable_readings
SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month,
       count(*) FILTER (offline) AS offline_readings,
       sum(ac_power) FILTER (NOT offline) / sum(poa_irradiance) FILTER (NOT offline) AS kw_per_irradiance,
       kw_per_irradiance * sum(poa_irradiance) FILTER (offline) / 4 AS lost_kwh
FROM usable_readings GROUP BY 1, 2, 3
HAVING offline_readings > 0
