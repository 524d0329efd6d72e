WITH days AS (
    SELECT DISTINCT branch_id, employee_id, date
    FROM timesheets
    JOIN employees USING (employee_id)
    WHERE branch_id IS NOT NULL
), counts AS MATERIALIZED (
    SELECT branch_id, date + age::INTEGER AS last_update,
           count(DISTINCT employee_id) AS active_employees
    FROM (SELECT *, unnest(generate_series(1, 30)) AS age FROM days)
    GROUP BY ALL
)
SELECT * FROM counts WHERE last_update <= (SELECT max(date) + 1 FROM timesheets)
