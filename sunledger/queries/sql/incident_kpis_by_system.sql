-- uses: timed_tickets
SELECT row_number() OVER (ORDER BY system_id) AS row_no, system_id, count(ticket_id) AS total_incidents,
       count(*) FILTER (status = 'open') AS open_incidents,
       avg(response_hrs) AS avg_response_hrs, avg(resolution_hrs) AS avg_resolution_hrs
FROM (SELECT DISTINCT system_id FROM incidents)
LEFT JOIN (FROM timed_tickets WHERE severity IN ('P1', 'P2', 'P3')) USING (system_id)
GROUP BY system_id
