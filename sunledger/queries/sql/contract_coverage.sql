WITH reporting AS (
    SELECT DISTINCT system_id, measured_on::DATE AS day, true AS reported FROM telemetry
), term_days AS (
    SELECT system_id, unnest(generate_series(effective_date::DATE, expiry_date::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM contracts
)
SELECT system_id, year(day)::INT AS year, month(day)::INT AS month, count(*)::INT AS contract_days,
       count(reported)::INT AS reporting_days, count(reported) / count(*) AS coverage
FROM term_days LEFT JOIN reporting USING (system_id, day)
WHERE day BETWEEN (SELECT min(day) FROM reporting) AND (SELECT max(day) FROM reporting)
GROUP BY ALL
