-- uses: compliance_rates_in_range
SELECT * FROM compliance_rates_in_range WHERE period BETWEEN DATE '2023-03-15' AND DATE '2024-10-01'
