WITH points AS (
    SELECT system_id, measured_on, avg(ac_power) AS power, sum(ac_power) / 4 AS nominal
    FROM telemetry WHERE ac_power IS NOT NULL GROUP BY ALL
), segments AS (
    SELECT *, date_diff('microsecond', measured_on, lead(measured_on) OVER w) / 3.6e9 AS hours,
           (power + lead(power) OVER w) / 2 AS mean_power
    FROM points WINDOW w AS (PARTITION BY system_id ORDER BY measured_on)
)
SELECT system_id, year(measured_on)::INT AS year, month(measured_on)::INT AS month,
       sum(if(hours <= 1, mean_power * hours, 0)) AS integrated_kwh, sum(if(hours <= 1, hours, 0)) AS covered_hrs,
       sum(nominal) AS nominal_kwh
FROM segments GROUP BY ALL
