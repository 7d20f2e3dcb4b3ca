SELECT ticket.ticket_id, system_id, category, fix.ticket_id AS previous_ticket_id,
       date_diff('microsecond', fix.resolved_at, ticket.created_at) / 3.6e9 AS hours_since_fix
FROM incidents AS ticket JOIN incidents AS fix USING (system_id, category)
WHERE fix.created_at < ticket.created_at AND fix.resolved_at <= ticket.created_at
QUALIFY row_number() OVER (PARTITION BY ticket.ticket_id ORDER BY fix.resolved_at DESC, fix.ticket_id) = 1
    AND hours_since_fix <= 168
