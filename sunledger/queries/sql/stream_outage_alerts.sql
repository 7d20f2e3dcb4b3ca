-- uses: readings
WITH times AS (
    SELECT system_id, measured_on, count(*) AS n,
           measured_on > lag(measured_on) OVER (PARTITION BY system_id ORDER BY measured_on)
                         + INTERVAL 90 MINUTE AS apart
    FROM readings WHERE offline GROUP BY system_id, measured_on
)
SELECT system_id, min(measured_on) AS first_offline_at, max(measured_on) AS last_offline_at,
       sum(n)::BIGINT AS offline_readings
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY system_id ORDER BY measured_on) AS alert FROM times)
GROUP BY system_id, alert
