-- uses: penalised_months, compliance_report
WITH means AS (
    SELECT system_id, count(*)::INT AS month_count, avg(fleet_risk_score) AS mean_score,
           avg(uptime_lost) AS uptime_points, avg(energy_lost) AS energy_points,
           avg(response_lost) AS response_points, avg(resolution_lost) AS resolution_points,
           [sum(uptime_lost), sum(energy_lost), sum(response_lost), sum(resolution_lost)] AS lost,
           regr_slope(fleet_risk_score, year * 12 + month) AS slope
    FROM penalised_months JOIN compliance_report USING (system_id, year, month) GROUP BY ALL
)
SELECT * EXCLUDE (lost, slope),
       ['uptime', 'energy', 'response', 'resolution'][list_position(lost, nullif(list_max(lost), 0))] AS main_cause,
       CASE WHEN month_count > 1 THEN if(abs(slope) < 1e-9, 0, slope) END AS score_slope
FROM means
