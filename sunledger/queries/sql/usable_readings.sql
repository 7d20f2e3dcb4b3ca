-- uses: readings
-- The readings with possible power under plausible daylight.
SELECT readings.*, dc_capacity_kw
FROM readings JOIN systems USING (system_id)
WHERE dc_capacity_kw > 0 AND poa_irradiance BETWEEN 50 AND 1500 AND ac_power BETWEEN 0 AND dc_capacity_kw
