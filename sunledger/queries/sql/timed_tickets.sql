-- The tickets with the hours taken to respond and to resolve.
SELECT *,
       date_diff('microsecond', created_at, responded_at) / 3.6e9 AS response_hrs,
       date_diff('microsecond', created_at, resolved_at) / 3.6e9 AS resolution_hrs
FROM incidents
