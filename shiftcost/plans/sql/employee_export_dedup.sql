SELECT employe_id AS employee_id, branch_id, salary, join_date, resign_date,
       count(*) OVER same_id AS source_rows,
       count(DISTINCT (branch_id, salary, join_date, resign_date)) OVER same_id AS variants,
       (source_rows - 1) * (
           SELECT count(date) FROM timesheets WHERE timesheets.employee_id = employe_id
       ) AS extra_fact_rows
FROM employee_export
WHERE employe_id IS NOT NULL
WINDOW same_id AS (PARTITION BY employe_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY employe_id
    ORDER BY salary NULLS LAST, branch_id NULLS LAST, join_date NULLS LAST, resign_date NULLS LAST
)
