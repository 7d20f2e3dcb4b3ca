-- uses: daily_performance
WITH to_date AS (
    SELECT system_id, d.reading_date, greatest(date_trunc('month', d.reading_date)::DATE, first_date) AS since,
           d.reading_date - since + 1 AS gone, last_day(d.reading_date) - since + 1 AS days,
           sum(e.energy_kwh) AS energy_to_date_kwh, sum(e.reading_count) AS n,
           sum((e.reading_count * (1 - e.uptime_pct))::BIGINT) AS offline
    FROM daily_performance AS d JOIN daily_performance AS e USING (system_id)
    JOIN (SELECT system_id, min(reading_date) AS first_date FROM daily_performance GROUP BY 1) USING (system_id)
    WHERE e.reading_date BETWEEN date_trunc('month', d.reading_date) AND d.reading_date
    GROUP BY ALL
)
SELECT system_id, reading_date, energy_to_date_kwh, energy_to_date_kwh * days / gone AS projected_kwh,
       if(projected_kwh < min_monthly_kwh, 'BREACH',
          if(projected_kwh < min_monthly_kwh * 1.05, 'AT_RISK', 'COMPLIANT')) AS projected_energy_status,
       (n * days - offline * gone) / (n * days) AS projected_uptime_pct,
       projected_uptime_pct < uptime_sla_pct AS projected_uptime_breach
FROM to_date JOIN contracts USING (system_id)
