-- uses: monthly_performance
SELECT system_id, sla_percent, count(*) FILTER (uptime_pct < promise)::INT AS breach_months,
       count(*) FILTER (uptime_pct >= promise AND uptime_pct < promise + 0.02)::INT AS at_risk_months,
       count(*) FILTER (uptime_pct >= promise + 0.02)::INT AS compliant_months
FROM (
    SELECT *, sla_percent / 100 AS promise
    FROM (SELECT *, unnest([95, 96, 97, 98, 99]) AS sla_percent FROM monthly_performance)
)
GROUP BY ALL
