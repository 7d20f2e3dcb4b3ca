WITH tickets AS (
    SELECT if(severity IN ('P1', 'P2', 'P3'), severity, 'other') AS severity, created_at::DATE AS opens,
           if(resolved_at < created_at, created_at, resolved_at)::DATE AS closes
    FROM incidents
), days AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS backlog_date FROM tickets
)
SELECT backlog_date, severity, count(*) FILTER (opens = backlog_date) AS opened,
       count(*) FILTER (closes = backlog_date) AS closed,
       count(*) FILTER (opens <= backlog_date AND (closes IS NULL OR closes > backlog_date)) AS backlog
FROM (SELECT *, unnest(['P1', 'P2', 'P3', 'other']) AS severity FROM days) LEFT JOIN tickets USING (severity)
GROUP BY ALL
