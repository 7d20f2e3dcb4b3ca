-- uses: readings, judged_lines
WITH delivered AS (
    SELECT system_id, measured_on, ac_power, status = 'offline' AS offline
    FROM judged_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY system_id, measured_on ORDER BY delivered_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month,
       count(*) FILTER (origin = 'inserted') AS inserted_keys, count(*) FILTER (origin = 'updated') AS updated_keys,
       count(*) AS total_intervals, sum(ac_power / 4) AS total_ac_energy_kwh,
       count(*) FILTER (NOT offline) / count(*) AS uptime_pct
FROM (
    SELECT *, 'inserted' AS origin FROM delivered ANTI JOIN readings USING (system_id, measured_on)
    UNION ALL
    SELECT *, 'updated' FROM delivered SEMI JOIN readings USING (system_id, measured_on)
    UNION ALL
    SELECT system_id, measured_on, ac_power, offline, 'kept'
    FROM readings ANTI JOIN delivered USING (system_id, measured_on)
)
GROUP BY ALL
