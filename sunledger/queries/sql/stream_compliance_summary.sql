-- uses: compliance_summary
SELECT * FROM compliance_summary
