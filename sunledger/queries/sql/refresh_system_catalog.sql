-- uses: load_system_catalog
WITH export AS (
    SELECT DISTINCT * FROM load_system_catalog
), actions AS (
    SELECT system_id,
           CASE WHEN count(e.system_id) > 1 THEN 'conflict' WHEN count(e.system_id) = 0 THEN 'missing'
                WHEN count(s.system_id) = 0 THEN 'inserted'
                WHEN system_id IN (SELECT system_id FROM (FROM export EXCEPT FROM systems)) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (SELECT system_id FROM systems UNION SELECT system_id FROM export)
    LEFT JOIN systems AS s USING (system_id) LEFT JOIN export AS e USING (system_id)
    GROUP BY system_id
)
SELECT export.*, action FROM actions JOIN export USING (system_id) WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT system_id, systems.* EXCLUDE (system_id), action
FROM actions LEFT JOIN systems USING (system_id) WHERE action NOT IN ('inserted', 'updated')
