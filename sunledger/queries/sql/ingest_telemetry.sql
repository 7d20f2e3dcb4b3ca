-- uses: judged_lines
SELECT system_id, measured_on, ac_power, poa_irradiance, inverter_error_code, status
FROM judged_lines WHERE reason IS NULL
