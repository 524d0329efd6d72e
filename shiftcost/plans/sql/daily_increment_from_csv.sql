-- Work dates from 2020-03-14 on are loaded with the export reduced to one row per id.
WITH timesheets AS (
    SELECT * FROM ${scan_timesheets_csv} WHERE accepted AND date >= DATE '2019-07-02' - 1
), employee_export AS (
    SELECT * RENAME (employee_id AS employe_id) FROM ${scan_employees_csv} WHERE accepted
), keyed AS ${employee_export_dedup}, fact AS MATERIALIZED (
    SELECT * FROM ${daily_fact} WHERE date < DATE '2020-03-14'
    UNION ALL
    SELECT * FROM (
        WITH employee_export AS (SELECT * RENAME (employee_id AS employe_id) FROM keyed)
        SELECT * FROM ${daily_fact} WHERE date >= DATE '2020-03-14'
    )
)
SELECT * FROM ${snapshots_of_fact} WHERE last_update <= DATE '2020-03-16'
