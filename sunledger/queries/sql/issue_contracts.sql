SELECT 'CONTRACT-' || system_id AS contract_id, system_id,
       TIMESTAMP '2015-01-01' AS effective_date, TIMESTAMP '2025-12-31' AS expiry_date,
       0.97::DOUBLE AS uptime_sla_pct, dc_capacity_kw * 80 AS min_monthly_kwh,
       if(dc_capacity_kw > 50, 4, 8)::BIGINT AS response_time_hrs,
       if(dc_capacity_kw > 50, 24, 48)::BIGINT AS resolution_time_hrs
FROM systems
