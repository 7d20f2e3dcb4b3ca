-- uses: timed_tickets
WITH selected AS (
    SELECT 'default' AS selection, * FROM timed_tickets WHERE severity IN ('P1', 'P2', 'P3')
    UNION ALL SELECT 'unfiltered', * FROM timed_tickets
    UNION ALL SELECT 'critical', * FROM timed_tickets WHERE severity = 'P1'
    UNION ALL SELECT 'unknown_severity', * FROM timed_tickets WHERE severity = 'P0'
    UNION ALL SELECT 'busiest_system', * FROM timed_tickets WHERE severity IN ('P1', 'P2')
        AND system_id = (SELECT system_id FROM incidents GROUP BY system_id ORDER BY count(*) DESC, system_id LIMIT 1)
)
SELECT selection, count(ticket_id) AS total_incidents, count(*) FILTER (status = 'open') AS open_incidents,
       avg(response_hrs) AS avg_response_hrs, avg(resolution_hrs) AS avg_resolution_hrs
FROM (SELECT unnest(['default', 'unfiltered', 'critical', 'unknown_severity', 'busiest_system']) AS selection)
LEFT JOIN selected USING (selection)
GROUP BY ALL
