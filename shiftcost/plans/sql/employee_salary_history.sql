WITH entries AS (
    SELECT employee_id, NULL::DATE AS day, false AS is_removal, branch_id, salary FROM employees
    UNION ALL
    SELECT employee_id, effective_date, is_removal, branch_id, salary
    FROM employee_changes
    WHERE effective_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY employee_id, effective_date ORDER BY change_id DESC)
), runs AS (
    SELECT *, lead(day) OVER in_order AS next_day, row_number() OVER in_order AS position,
           position - row_number() OVER (
               PARTITION BY employee_id, is_removal, branch_id, salary ORDER BY day NULLS FIRST
           ) AS run
    FROM entries
    WINDOW in_order AS (PARTITION BY employee_id ORDER BY day NULLS FIRST)
)
SELECT employee_id,
       (row_number() OVER (PARTITION BY employee_id ORDER BY min(position)))::INTEGER AS version,
       branch_id, salary,
       first(day ORDER BY position) AS valid_from, last(next_day ORDER BY position) AS valid_to
FROM runs
WHERE NOT is_removal
GROUP BY employee_id, branch_id, salary, run
