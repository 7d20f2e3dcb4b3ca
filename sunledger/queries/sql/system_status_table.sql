-- uses: latest_snapshot
SELECT row_number() OVER (ORDER BY fleet_risk_score, system_id) AS row_no,
       system_id, system_name, site_location, overall_status, fleet_risk_score
FROM latest_snapshot
