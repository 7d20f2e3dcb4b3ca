-- uses: outage_episodes
WITH spans AS (
    SELECT system_id, date_diff('microsecond', min(measured_on), max(measured_on)) / 3.6e9 AS observed_hrs
    FROM telemetry GROUP BY ALL
)
SELECT system_id, observed_hrs, count(started_at) AS outage_count, coalesce(sum(duration_hrs), 0) AS downtime_hrs,
       downtime_hrs / nullif(outage_count, 0) AS mttr_hrs,
       (observed_hrs - downtime_hrs) / nullif(outage_count, 0) AS mtbf_hrs,
       (observed_hrs - downtime_hrs) / nullif(observed_hrs, 0) AS availability
FROM spans LEFT JOIN outage_episodes USING (system_id)
GROUP BY system_id, observed_hrs
