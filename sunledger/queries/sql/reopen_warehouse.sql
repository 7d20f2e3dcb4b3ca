-- uses: monthly_performance, compliance_summary
SELECT system_id, year, month, intervals_before, total_intervals, total_ac_energy_kwh, m.uptime_pct, overall_status
FROM monthly_performance AS m
JOIN (
    SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month,
           count(*) FILTER (received_at < date_trunc('month', measured_on) + INTERVAL 1 MONTH + INTERVAL 2 DAY)
               AS intervals_before
    FROM telemetry GROUP BY 1, 2, 3
) USING (system_id, year, month)
LEFT JOIN compliance_summary USING (system_id, year, month)
