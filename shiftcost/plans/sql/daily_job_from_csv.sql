WITH timesheets AS (
    SELECT * FROM ${scan_timesheets_csv} WHERE accepted AND date >= DATE '2019-07-02' - 1
), employee_export AS (
    SELECT employee_id AS employe_id, branch_id, salary FROM ${scan_employees_csv} WHERE accepted
)
SELECT * FROM ${all_snapshots} WHERE last_update <= DATE '2020-03-16'
