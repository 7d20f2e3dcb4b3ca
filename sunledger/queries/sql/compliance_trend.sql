-- uses: compliance_rates
SELECT period, unnest(['Overall', 'Uptime', 'Energy']) AS metric,
       100 * unnest([overall_compliant, uptime_compliant, energy_compliant]) AS compliance_rate
FROM compliance_rates
