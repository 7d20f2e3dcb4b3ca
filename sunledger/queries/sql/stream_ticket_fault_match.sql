-- uses: readings
SELECT ticket_id, system_id, count(*) AS offline_readings, min(measured_on) AS first_offline_at
FROM incidents JOIN readings USING (system_id)
WHERE offline AND measured_on BETWEEN created_at - INTERVAL 2 HOUR AND created_at
GROUP BY ALL
