-- uses: latest_snapshot
SELECT count(*) AS total_systems, 100 * avg((overall_status = 'COMPLIANT')::INT) AS pct_compliant,
       count(*) FILTER (overall_status = 'BREACH') AS active_breaches, avg(fleet_risk_score) AS avg_risk_score
FROM latest_snapshot
