-- uses: readings
SELECT system_id, measured_on AS last_measured_on,
       date_diff('microsecond', measured_on, max(measured_on) OVER ()) / 3.6e9 AS silent_hrs,
       CASE WHEN silent_hrs > 24 THEN 'silent' WHEN offline THEN 'offline' ELSE 'online' END AS system_state
FROM readings
QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY measured_on DESC, offline DESC) = 1
