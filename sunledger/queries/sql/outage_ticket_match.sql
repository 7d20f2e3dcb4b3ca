-- uses: outage_episodes
SELECT o.system_id, started_at, last_offline_at, count(ticket_id) AS ticket_count,
       first(ticket_id ORDER BY created_at, ticket_id) AS first_ticket_id,
       date_diff('microsecond', started_at, min(created_at)) / 3.6e9 AS detection_hrs
FROM outage_episodes AS o LEFT JOIN incidents AS i
  ON i.system_id = o.system_id AND created_at BETWEEN started_at AND last_offline_at + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
