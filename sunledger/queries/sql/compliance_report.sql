-- uses: penalised_months
SELECT system_id, year, month, system_public_name AS system_name, site_location, dc_capacity_kw,
       uptime_pct, uptime_status, energy_actual_kwh, energy_expected_kwh, energy_status, overall_status,
       uptime_sla_pct, response_time_hrs, resolution_time_hrs,
       ifnull(total_incidents, 0) AS total_incidents, ifnull(open_incidents, 0) AS open_incidents,
       ifnull(response_breach_rate, 0) AS response_breach_rate,
       ifnull(resolution_breach_rate, 0) AS resolution_breach_rate,
       100 - uptime_lost - energy_lost - response_lost - resolution_lost AS fleet_risk_score
FROM penalised_months
