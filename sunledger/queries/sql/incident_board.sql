SELECT row_number() OVER (ORDER BY created_at DESC, ticket_id) AS row_no,
       ticket_id, system_id, created_at, severity, category, status,
       round_even(date_diff('microsecond', created_at, responded_at) / 3.6e8, 0) / 10 AS response_hrs,
       round_even(date_diff('microsecond', created_at, resolved_at) / 3.6e8, 0) / 10 AS resolution_hrs
FROM incidents WHERE severity IN ('P1', 'P2', 'P3')
