-- uses: readings
SELECT ticket_id, i.system_id, measured_on AS last_measured_on,
       date_diff('microsecond', measured_on, created_at) / 3.6e9 AS age_hrs, ac_power, reading_status
FROM incidents AS i ASOF LEFT JOIN (
    SELECT system_id, measured_on, max(ac_power) AS ac_power,
           if(bool_or(offline), 'offline', 'online') AS reading_status
    FROM readings GROUP BY ALL
) AS r ON r.system_id = i.system_id AND r.measured_on <= i.created_at
