-- uses: usable_readings
WITH counted AS (
    SELECT *, dc_capacity_kw * poa_irradiance / 1000 AS rated FROM usable_readings WHERE NOT offline
)
SELECT system_id, hour(measured_on)::INT AS hour_of_day, count(*) AS reading_count,
       sum(ac_power) / sum(rated) AS hour_ratio, hour_ratio / nullif(max(usual), 0) AS relative_ratio
FROM counted JOIN (SELECT system_id, sum(ac_power) / sum(rated) AS usual FROM counted GROUP BY ALL) USING (system_id)
GROUP BY 1, 2
