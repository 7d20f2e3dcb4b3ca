-- uses: compliance_report
WITH months AS (
    SELECT *, make_date(year, month, 1) AS period FROM compliance_report
), marked AS (
    SELECT *,
           (lag(overall_status) OVER w = 'BREACH' AND lag(period) OVER w + INTERVAL 1 MONTH = period) IS TRUE AS goes_on,
           lead(period) OVER w IS NULL AS is_last
    FROM months WINDOW w AS (PARTITION BY system_id ORDER BY period)
)
SELECT system_id, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS month_count,
       count(*) FILTER (uptime_status = 'BREACH')::INT AS uptime_breach_months,
       count(*) FILTER (energy_status = 'BREACH')::INT AS energy_breach_months, bool_or(is_last) AS is_ongoing
FROM (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY system_id ORDER BY period) AS streak FROM marked)
WHERE overall_status = 'BREACH'
GROUP BY system_id, streak
