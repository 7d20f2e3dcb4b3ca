-- uses: ticket_breach_flags
WITH waiting AS (
    SELECT *, (SELECT max(created_at) FROM incidents) AS as_of
    FROM ticket_breach_flags JOIN incidents USING (ticket_id, system_id) WHERE status = 'open'
)
SELECT * EXCLUDE (as_of), date_diff('microsecond', due_at, as_of) / 3.6e9 AS overdue_hrs
FROM (
    SELECT ticket_id, system_id, 'response' AS duty, response_due_at AS due_at, as_of
    FROM waiting WHERE responded_at IS NULL
    UNION ALL
    SELECT ticket_id, system_id, 'resolution', resolution_due_at, as_of FROM waiting WHERE resolved_at IS NULL
)
WHERE due_at < as_of
