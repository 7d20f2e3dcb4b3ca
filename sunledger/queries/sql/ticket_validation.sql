SELECT ticket_id, system_id, problem
FROM (
    SELECT ticket_id, system_id,
           coalesce(severity, '') NOT IN ('P1', 'P2', 'P3') AS unknown_severity,
           coalesce(category, '') NOT IN (
               'inverter_fault', 'communication_loss', 'degraded_output', 'sensor_error', 'grid_fault'
           ) AS unknown_category,
           coalesce(status, '') NOT IN ('open', 'resolved') AS unknown_status,
           responded_at < created_at AS response_before_creation,
           resolved_at < created_at AS resolution_before_creation,
           resolved_at < responded_at AS resolution_before_response,
           status = 'resolved' AND resolved_at IS NULL AS resolved_without_time,
           status = 'open' AND resolved_at IS NOT NULL AS open_with_resolution
    FROM incidents
) UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (ticket_id, system_id))))
WHERE found
