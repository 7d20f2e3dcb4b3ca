-- uses: readings
WITH filled AS (
    SELECT system_id, time_bucket(INTERVAL 15 MINUTE, measured_on) AS slot, count(*) AS n, avg(ac_power) AS ac_power,
           avg(poa_irradiance) AS poa_irradiance, avg((NOT offline)::INT) AS online_share
    FROM readings GROUP BY ALL
)
SELECT system_id, slot + to_minutes(age) AS slot_start, if(age = 0, n, 0) AS reading_count,
       ac_power, poa_irradiance, online_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS age FROM filled)
QUALIFY row_number() OVER (PARTITION BY system_id, slot + to_minutes(age) ORDER BY age) = 1
