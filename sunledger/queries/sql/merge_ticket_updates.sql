SELECT ticket_id, system_id, created_at, responded_at, resolved_at, severity, category, status,
       update_id AS last_update_id, if(ticket_id IN (SELECT ticket_id FROM incidents), 'updated', 'inserted') AS action
FROM incident_updates
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, 'kept' FROM incidents ANTI JOIN incident_updates USING (ticket_id)
