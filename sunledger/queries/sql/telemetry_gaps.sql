-- uses: reading_steps
SELECT system_id, measured_on AS last_seen_at, next_at AS next_seen_at, micros / 3.6e9 AS gap_hrs
FROM reading_steps WHERE next_at > measured_on + INTERVAL 24 HOUR
