-- uses: compliance_report
SELECT system_name, strftime(make_date(year, month, 1), '%Y-%m') AS period_label,
       avg(fleet_risk_score) AS mean_score, count(*) AS system_count
FROM compliance_report WHERE system_name IS NOT NULL GROUP BY ALL
