-- uses: compliance_report
SELECT system_id, make_date(year, month, 1) AS first_period, system_name, site_location, dc_capacity_kw,
       uptime_sla_pct, response_time_hrs, resolution_time_hrs
FROM compliance_report
QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY year, month) = 1
