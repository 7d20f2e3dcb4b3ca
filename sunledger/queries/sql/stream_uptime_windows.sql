-- uses: readings
SELECT system_id, time_bucket(INTERVAL 6 HOUR, measured_on) - to_hours(hours_back) AS window_start,
       count(*) AS reading_count, count(*) FILTER (NOT offline) / count(*) AS uptime_pct,
       uptime_pct < max(uptime_sla_pct) AS below_sla
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM readings) JOIN contracts USING (system_id)
GROUP BY 1, 2
