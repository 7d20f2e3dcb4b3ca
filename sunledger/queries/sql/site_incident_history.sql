-- uses: timed_tickets
SELECT system_id, row_number() OVER (PARTITION BY system_id ORDER BY created_at DESC, ticket_id) AS row_no,
       ticket_id, created_at, severity, category, status, response_hrs, resolution_hrs
FROM timed_tickets
