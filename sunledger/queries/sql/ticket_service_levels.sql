-- uses: ticket_breach_flags, timed_tickets
SELECT ['both', 'severity', 'category', 'all'][grouping(severity, category) + 1] AS breakdown, severity, category,
       count(*) AS ticket_count, avg(response_breached::INT) AS response_breach_rate,
       avg(resolution_breached::INT) AS resolution_breach_rate,
       quantile_cont(resolution_hrs, 0.5) AS median_resolution_hrs,
       quantile_cont(resolution_hrs, 0.9) AS p90_resolution_hrs
FROM ticket_breach_flags JOIN timed_tickets USING (ticket_id)
GROUP BY CUBE (severity, category)
HAVING count(*) > 0
