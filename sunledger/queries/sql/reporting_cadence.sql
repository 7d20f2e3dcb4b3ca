-- uses: reading_steps
SELECT system_id, sum(n) OVER (PARTITION BY system_id)::BIGINT AS step_count, micros / 1e6 AS usual_step_seconds,
       n / nullif(step_count, 0) AS usual_share, 900 / usual_step_seconds AS energy_factor
FROM (SELECT system_id, micros, count(micros) AS n FROM reading_steps GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY n DESC, micros) = 1
