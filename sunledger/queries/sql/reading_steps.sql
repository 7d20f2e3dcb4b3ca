-- Each distinct time of a system with the next one.
SELECT *, date_diff('microsecond', measured_on, next_at) AS micros
FROM (
    SELECT *, lead(measured_on) OVER (PARTITION BY system_id ORDER BY measured_on) AS next_at
    FROM (SELECT DISTINCT system_id, measured_on FROM telemetry)
)
