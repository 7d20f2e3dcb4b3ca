WITH yields AS (
    SELECT system_id, measured_on::DATE AS reading_date, site_location,
           avg(ac_power) / max(dc_capacity_kw) AS midday_yield
    FROM telemetry JOIN systems USING (system_id)
    WHERE site_location IS NOT NULL AND dc_capacity_kw > 0 AND ac_power BETWEEN 0 AND dc_capacity_kw
      AND measured_on::TIME >= '10:00' AND measured_on::TIME < '14:00'
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS peer_count, median(midday_yield) OVER peers AS peer_median,
       midday_yield / nullif(peer_median, 0) AS relative_yield
FROM yields WINDOW peers AS (PARTITION BY site_location, reading_date)
QUALIFY peer_count >= 3
