-- uses: compliance_report
-- For each month, the fractions of its systems that are compliant.
SELECT make_date(year, month, 1) AS period, count(*) AS reporting_systems,
       avg((overall_status = 'COMPLIANT')::INT) AS overall_compliant,
       avg((uptime_status = 'COMPLIANT')::INT) AS uptime_compliant,
       avg((energy_status = 'COMPLIANT')::INT) AS energy_compliant
FROM compliance_report GROUP BY ALL
