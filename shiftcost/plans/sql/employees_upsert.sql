WITH deciding AS (
    SELECT *
    FROM employee_changes
    WHERE effective_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id ORDER BY effective_date DESC, change_id DESC
    )
)
SELECT employee_id, branch_id, salary, join_date, resign_date, change_id
FROM deciding
WHERE NOT is_removal
UNION ALL
SELECT *, NULL FROM employees ANTI JOIN deciding USING (employee_id)
