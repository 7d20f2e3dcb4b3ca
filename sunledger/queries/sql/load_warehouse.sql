-- uses: monthly_performance, compliance_summary
SELECT 'systems' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM systems
UNION ALL SELECT 'contracts', 'table', count(*) FROM contracts
UNION ALL SELECT 'incidents', 'table', count(*) FROM incidents
UNION ALL SELECT 'performance', 'table', count(*) FROM telemetry
UNION ALL SELECT 'monthly_performance', 'view', count(*) FROM monthly_performance
UNION ALL SELECT 'compliance_summary', 'view', count(*) FROM compliance_summary
