-- uses: compliance_report
SELECT *, CASE WHEN system_id NOT IN (SELECT system_id FROM contracts) THEN 'no_contract'
               WHEN system_id NOT IN (SELECT system_id FROM systems) THEN 'not_registered'
               ELSE 'no_readings' END AS reason
FROM (SELECT ticket_id, system_id, year(created_at)::INT AS year, month(created_at)::INT AS month FROM incidents)
ANTI JOIN compliance_report USING (system_id, year, month)
