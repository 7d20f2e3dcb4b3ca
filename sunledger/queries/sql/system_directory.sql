-- uses: site_profiles
SELECT row_number() OVER (ORDER BY system_name NULLS LAST, system_id) AS row_no, system_id, system_name,
       CASE WHEN system_name IS NOT NULL THEN max(system_id) OVER (PARTITION BY system_name) END AS resolved_system_id
FROM site_profiles
