-- uses: readings
WITH days AS (
    SELECT system_id, measured_on::DATE AS day, count(*) AS n, count(*) FILTER (NOT offline) AS online
    FROM readings GROUP BY ALL
), windows AS (
    SELECT system_id, d.day AS reading_date, count(*)::INT AS window_days, sum(w.n)::BIGINT AS window_readings,
           sum(w.online) / sum(w.n) AS uptime_pct
    FROM days AS d JOIN days AS w USING (system_id)
    WHERE w.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
)
SELECT windows.*, if(uptime_pct < uptime_sla_pct, 'BREACH',
                     if(uptime_pct < uptime_sla_pct + 0.02, 'AT_RISK', 'COMPLIANT')) AS uptime_status
FROM windows JOIN contracts USING (system_id)
