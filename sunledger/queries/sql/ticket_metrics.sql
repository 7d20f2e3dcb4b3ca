-- uses: ticket_breach_flags
SELECT system_id, year, month, count(*) AS total_incidents, count(*) FILTER (status = 'open') AS open_incidents,
       count(*) FILTER (response_breached) / count(*) AS response_breach_rate,
       count(*) FILTER (resolution_breached) / count(*) AS resolution_breach_rate
FROM ticket_breach_flags JOIN incidents USING (ticket_id, system_id)
GROUP BY ALL
