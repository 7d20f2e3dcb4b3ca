WITH RECURSIVE faults AS (
    SELECT DISTINCT system_id, site_location, date_trunc('hour', measured_on) AS hour, inverter_error_code
    FROM telemetry JOIN systems USING (system_id) WHERE has_error_code AND inverter_error_code <> 0
), links AS (
    SELECT a.system_id, b.system_id AS partner
    FROM faults AS a JOIN faults AS b USING (site_location, hour, inverter_error_code)
    WHERE a.system_id <> b.system_id GROUP BY ALL HAVING count(DISTINCT hour::DATE) >= 2
), reachable AS (
    SELECT system_id, system_id AS member FROM systems
    UNION
    SELECT r.system_id, partner FROM reachable AS r JOIN links ON links.system_id = r.member
)
SELECT system_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.system_id = reachable.system_id) AS link_count
FROM reachable GROUP BY system_id
