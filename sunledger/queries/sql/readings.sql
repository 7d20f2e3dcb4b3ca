-- The stored readings, each marked as offline or not.
SELECT *, has_error_code AND inverter_error_code IS DISTINCT FROM 0 AS offline
FROM telemetry
