WITH points AS (
    SELECT system_id, measured_on, max(poa_irradiance) AS stuck_value
    FROM telemetry WHERE poa_irradiance IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY measured_on)
              - row_number() OVER (PARTITION BY system_id, stuck_value ORDER BY measured_on) AS island
    FROM points
)
SELECT system_id, min(measured_on) AS started_at, max(measured_on) AS ended_at, stuck_value, count(*) AS time_count
FROM islands GROUP BY system_id, stuck_value, island
HAVING stuck_value > 0 AND time_count >= 4 AND ended_at >= started_at + INTERVAL 2 HOUR
