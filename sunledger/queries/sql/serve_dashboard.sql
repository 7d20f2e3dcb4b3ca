-- Two readings an hour instead of four give each reading twice the energy.
WITH doubled AS (
    SELECT * REPLACE (2 * ac_power AS ac_power) FROM telemetry
)
SELECT * FROM (WITH telemetry AS (SELECT * FROM doubled) SELECT * FROM ${dashboard_figures})
