WITH exported AS (
    SELECT DISTINCT * FROM ${project_rename} WHERE employee_id IS NOT NULL
)
SELECT employee_id, 'differs' AS status, count(*) AS export_variants,
       bool_or(exported.branch_id IS DISTINCT FROM employees.branch_id) AS branch_differs,
       bool_or(exported.salary IS DISTINCT FROM employees.salary) AS salary_differs,
       bool_or(exported.join_date IS DISTINCT FROM employees.join_date) AS join_differs,
       bool_or(exported.resign_date IS DISTINCT FROM employees.resign_date) AS resign_differs
FROM exported
JOIN employees USING (employee_id)
GROUP BY employee_id
HAVING branch_differs OR salary_differs OR join_differs OR resign_differs
UNION ALL BY NAME
SELECT employee_id, 'export_only' AS status, count(*) AS export_variants
FROM exported
ANTI JOIN employees USING (employee_id)
GROUP BY employee_id
UNION ALL BY NAME
SELECT employee_id, 'stored_only' AS status, 0 AS export_variants
FROM employees
ANTI JOIN exported USING (employee_id)
