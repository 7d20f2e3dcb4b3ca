-- uses: compliance_report, verdicts
SELECT *, coalesce(round_even(1000 * report_rows / nullif(sum(report_rows) OVER (), 0), 0) / 10, 0) AS pct
FROM (
    SELECT overall_status, row_no, count(system_id) AS report_rows
    FROM verdicts LEFT JOIN compliance_report USING (overall_status) GROUP BY ALL
)
