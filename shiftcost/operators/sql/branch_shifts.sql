SELECT shifts.*, branch_id
FROM ${distinct_shifts} AS shifts
JOIN employees USING (employee_id)
WHERE branch_id IS NOT NULL
