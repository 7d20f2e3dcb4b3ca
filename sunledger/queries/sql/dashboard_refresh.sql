-- uses: fleet_kpis, fleet_status_counts, system_status_table, compliance_trend, site_profiles, site_incident_history, incident_board, risk_heatmap
SELECT 'fleet_kpis' AS data_set, 'overview' AS tab, count(*) AS row_count FROM fleet_kpis
UNION ALL SELECT 'fleet_status_counts', 'overview', count(*) FROM fleet_status_counts
UNION ALL SELECT 'system_status_table', 'overview', count(*) FROM system_status_table
UNION ALL SELECT 'compliance_trend', 'trends', count(*) FROM compliance_trend
UNION ALL SELECT 'site_profiles', 'drilldown', count(*) FROM site_profiles
UNION ALL SELECT 'site_incident_history', 'drilldown', count(*) FROM site_incident_history
UNION ALL SELECT 'incident_board', 'incidents', count(*) FROM incident_board
UNION ALL SELECT 'risk_heatmap', 'heatmap', count(*) FROM risk_heatmap
