-- uses: readings
SELECT ticket_id, i.system_id, count(offline) AS reading_count, count(*) FILTER (offline) AS offline_readings,
       avg(offline::INT) AS offline_share
FROM incidents AS i LEFT JOIN readings AS r
  ON r.system_id = i.system_id AND measured_on >= created_at AND measured_on < coalesce(resolved_at, 'infinity')
GROUP BY ALL
