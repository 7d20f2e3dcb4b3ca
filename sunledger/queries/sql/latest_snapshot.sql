-- uses: compliance_report
SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY system_id ORDER BY period)
FROM (SELECT *, make_date(year, month, 1) AS period FROM compliance_report) AS dated
QUALIFY dated.period = max(dated.period) OVER (PARTITION BY system_id)
