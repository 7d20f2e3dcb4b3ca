-- uses: compliance_report
SELECT CASE grouping(site_location, year) WHEN 0 THEN 'site_year' WHEN 1 THEN 'site' ELSE 'fleet' END AS rollup_level,
       site_location, year, count(DISTINCT system_id) AS system_count, count(*) AS system_months,
       count(*) FILTER (overall_status = 'BREACH') AS breach_months, sum(energy_actual_kwh) AS energy_actual_kwh,
       sum(energy_expected_kwh) AS energy_expected_kwh, sum(total_incidents)::BIGINT AS total_incidents,
       avg(fleet_risk_score) AS mean_score
FROM compliance_report GROUP BY ROLLUP (site_location, year)
HAVING count(*) > 0
