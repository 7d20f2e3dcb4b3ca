-- uses: usable_readings
WITH days AS (
    SELECT system_id, measured_on::DATE AS day, sum(ac_power) / sum(poa_irradiance) AS ratio
    FROM usable_readings WHERE NOT offline GROUP BY ALL HAVING ratio > 0
)
SELECT early.system_id, count(*) AS pair_count, median(late.ratio / early.ratio) AS yearly_ratio
FROM days AS early JOIN days AS late ON late.system_id = early.system_id AND late.day = early.day + 365
GROUP BY ALL
