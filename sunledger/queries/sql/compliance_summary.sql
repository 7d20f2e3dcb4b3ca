-- uses: monthly_performance
SELECT system_id, year, month, uptime_pct,
       CASE WHEN uptime_pct < uptime_sla_pct THEN 'BREACH'
            WHEN uptime_pct < uptime_sla_pct + 0.02 THEN 'AT_RISK' ELSE 'COMPLIANT' END AS uptime_status,
       total_ac_energy_kwh AS energy_actual_kwh, min_monthly_kwh AS energy_expected_kwh,
       CASE WHEN total_ac_energy_kwh < min_monthly_kwh THEN 'BREACH'
            WHEN total_ac_energy_kwh < min_monthly_kwh * 1.05 THEN 'AT_RISK' ELSE 'COMPLIANT' END AS energy_status,
       CASE WHEN uptime_status = 'BREACH' OR energy_status = 'BREACH' THEN 'BREACH'
            WHEN uptime_status = 'AT_RISK' OR energy_status = 'AT_RISK' THEN 'AT_RISK'
            ELSE 'COMPLIANT' END AS overall_status
FROM monthly_performance JOIN contracts USING (system_id)
