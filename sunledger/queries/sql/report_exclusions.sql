-- uses: compliance_report
SELECT system_id, system_id IN (SELECT system_id FROM systems) AS is_registered,
       system_id IN (SELECT system_id FROM contracts) AS has_contract,
       (SELECT count(*) FROM telemetry AS t WHERE t.system_id = known.system_id) AS reading_count,
       (SELECT count(*) FROM incidents AS i WHERE i.system_id = known.system_id) AS ticket_count
FROM (
    SELECT system_id FROM telemetry UNION SELECT system_id FROM systems
    UNION SELECT system_id FROM contracts UNION SELECT system_id FROM incidents
) AS known ANTI JOIN compliance_report USING (system_id)
