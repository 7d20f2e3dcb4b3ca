-- uses: compliance_summary, ticket_metrics
-- The report's rows with the points that each cause takes off.
SELECT *, MAP {'COMPLIANT': 0, 'AT_RISK': 15, 'BREACH': 30} AS points,
       points[uptime_status] AS uptime_lost, points[energy_status] AS energy_lost,
       if(response_breach_rate > 0.2, 10, 0) AS response_lost,
       if(resolution_breach_rate > 0.2, 10, 0) AS resolution_lost
FROM compliance_summary JOIN systems USING (system_id) JOIN contracts USING (system_id)
LEFT JOIN ticket_metrics USING (system_id, year, month)
