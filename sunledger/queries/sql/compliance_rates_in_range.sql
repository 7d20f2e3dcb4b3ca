-- uses: compliance_rates
SELECT *, min(period) OVER () AS first_period, max(period) OVER () AS last_period
FROM compliance_rates
