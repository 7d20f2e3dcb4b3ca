-- uses: compliance_report
SELECT a.overall_status, b.overall_status AS next_status, count(*) AS month_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.overall_status) AS share
FROM compliance_report AS a JOIN compliance_report AS b USING (system_id)
WHERE make_date(b.year, b.month, 1) = make_date(a.year, a.month, 1) + INTERVAL 1 MONTH
GROUP BY 1, 2
