-- The three verdicts in the order in which they are shown.
SELECT * FROM (VALUES ('COMPLIANT', 1), ('AT_RISK', 2), ('BREACH', 3)) AS listed (overall_status, row_no)
