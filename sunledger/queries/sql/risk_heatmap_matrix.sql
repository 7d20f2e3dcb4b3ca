-- uses: compliance_report
SELECT row_number() OVER (ORDER BY system_name, year) AS row_no, *
FROM (SELECT system_name, year, month, fleet_risk_score FROM compliance_report WHERE system_name IS NOT NULL)
PIVOT (avg(fleet_risk_score) FOR month IN (
    1 AS m01, 2 AS m02, 3 AS m03, 4 AS m04, 5 AS m05, 6 AS m06,
    7 AS m07, 8 AS m08, 9 AS m09, 10 AS m10, 11 AS m11, 12 AS m12))
