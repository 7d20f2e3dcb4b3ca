-- uses: compliance_report, system_directory
SELECT row_number() OVER (ORDER BY year, month)::INT AS row_no, system_id, system_name,
       make_date(year, month, 1) AS period, uptime_pct * 100 AS uptime_percent, uptime_sla_pct * 100 AS sla_percent,
       energy_actual_kwh, energy_expected_kwh
FROM compliance_report
WHERE system_id = (SELECT resolved_system_id FROM system_directory WHERE row_no = 1)
