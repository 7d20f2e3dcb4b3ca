-- uses: fleet_kpis, worst_systems, compliance_rates, site_drilldown, incident_board
-- Every number of five views, by default and for a chosen site, range, severities and systems.
WITH overview AS (
    SELECT 'fleet_kpis' AS view_name, 'fleet' AS item, true AS is_default, true AS is_chosen,
           MAP {'total_systems': total_systems::DOUBLE, 'pct_compliant': pct_compliant,
                'active_breaches': active_breaches::DOUBLE, 'avg_risk_score': avg_risk_score} AS figures
    FROM fleet_kpis
    UNION ALL
    SELECT 'worst_systems', system_id::VARCHAR, true, true, MAP {'mean_score': mean_score} FROM worst_systems
), trend AS (
    SELECT 'compliance_rates_in_range', period::VARCHAR, true, period BETWEEN DATE '2024-02-15' AND DATE '2024-11-01',
           MAP {'overall_compliant': overall_compliant, 'uptime_compliant': uptime_compliant,
                'energy_compliant': energy_compliant}
    FROM compliance_rates
), site AS (
    SELECT 'site_drilldown', make_date(year, month, 1)::VARCHAR, system_id IN (SELECT system_id FROM site_drilldown),
           system_id = (SELECT max(system_id) FROM compliance_report
                        WHERE system_name = (SELECT max(system_name) FROM compliance_report)),
           MAP {'uptime_percent': uptime_pct * 100, 'sla_percent': uptime_sla_pct * 100,
                'energy_actual_kwh': energy_actual_kwh, 'energy_expected_kwh': energy_expected_kwh}
    FROM compliance_report
), board AS (
    SELECT 'incident_board', ticket_id, true,
           severity IN ('P1', 'P2')
               AND (system_id IN (SELECT system_id FROM worst_systems) OR NOT EXISTS (SELECT 1 FROM worst_systems)),
           MAP {'response_hrs': response_hrs, 'resolution_hrs': resolution_hrs}
    FROM incident_board
), shown AS (
    SELECT * EXCLUDE (figures), unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS metric_value
    FROM (FROM overview UNION ALL FROM trend UNION ALL FROM site UNION ALL FROM board)
)
SELECT 'default' AS selection, view_name, item, metric, metric_value FROM shown WHERE is_default
UNION ALL
SELECT 'chosen', view_name, item, metric, metric_value FROM shown WHERE is_chosen
