SELECT ticket_id, system_id, year(created_at)::INT AS year, month(created_at)::INT AS month,
       created_at + to_hours(response_time_hrs) AS response_due_at,
       created_at + to_hours(resolution_time_hrs) AS resolution_due_at,
       (responded_at > response_due_at) IS TRUE AS response_breached,
       (resolved_at > resolution_due_at) IS TRUE AS resolution_breached
FROM incidents JOIN contracts USING (system_id)
