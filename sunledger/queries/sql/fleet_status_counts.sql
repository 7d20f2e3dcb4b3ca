-- uses: latest_snapshot, verdicts
SELECT overall_status, row_no, count(system_id) AS system_count
FROM verdicts LEFT JOIN latest_snapshot USING (overall_status) GROUP BY ALL
