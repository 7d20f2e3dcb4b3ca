-- uses: compliance_report
SELECT row_number() OVER (ORDER BY mean_score, system_id)::INT AS row_no, *
FROM (
    SELECT system_id, system_name, sum(fleet_risk_score) / count(*) AS mean_score
    FROM compliance_report WHERE system_name IS NOT NULL GROUP BY ALL
)
QUALIFY row_no <= 5
