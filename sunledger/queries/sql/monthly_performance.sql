-- uses: readings
SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month,
       sum(ac_power) / 4 AS total_ac_energy_kwh, avg(poa_irradiance) AS avg_irradiance,
       count(*) AS total_intervals, count(*) FILTER (NOT offline) AS online_intervals,
       online_intervals / total_intervals AS uptime_pct
FROM readings GROUP BY 1, 2, 3
