-- uses: readings
WITH times AS (
    SELECT system_id, measured_on, bool_or(offline) AS down, max(inverter_error_code) FILTER (offline) AS code
    FROM readings GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT down) OVER w AS online_so_far, lead(measured_on) OVER w AS next_at
    FROM times WINDOW w AS (PARTITION BY system_id ORDER BY measured_on)
)
SELECT system_id, min(measured_on) AS started_at, max(measured_on) AS last_offline_at,
       last(next_at ORDER BY measured_on) AS recovered_at, count(*) AS offline_times,
       date_diff('microsecond', started_at, coalesce(recovered_at, last_offline_at)) / 3.6e9 AS duration_hrs,
       first(code ORDER BY measured_on) AS first_code
FROM numbered WHERE down GROUP BY system_id, online_so_far
