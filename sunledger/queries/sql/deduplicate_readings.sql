SELECT system_id, measured_on, ac_power, poa_irradiance, inverter_error_code, has_error_code, module_temp,
       ambient_temp, received_at, count(*) OVER (PARTITION BY system_id, measured_on) AS copies
FROM telemetry
QUALIFY row_number() OVER (
    PARTITION BY system_id, measured_on
    ORDER BY received_at DESC, ac_power DESC NULLS LAST, poa_irradiance DESC NULLS LAST,
             inverter_error_code DESC NULLS LAST, has_error_code DESC, module_temp DESC NULLS LAST,
             ambient_temp DESC NULLS LAST) = 1
