-- uses: readings
SELECT system_id, measured_on::DATE AS reading_date, count(*) AS reading_count, avg((NOT offline)::INT) AS uptime_pct,
       sum(ac_power) / 4 AS energy_kwh, max(ac_power) AS peak_kw,
       first(measured_on ORDER BY ac_power DESC, measured_on) FILTER (ac_power IS NOT NULL) AS peak_at
FROM readings GROUP BY ALL
