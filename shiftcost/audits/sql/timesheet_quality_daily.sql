SELECT date, count(*) AS row_count, count(*) - count(DISTINCT timesheet_id) AS repeated_ids,
       count(*) FILTER (checkin IS NULL OR checkout IS NULL) AS null_punch,
       count(*) FILTER (
           (checkin IS NOT NULL AND start_secs IS NULL)
           OR (checkout IS NOT NULL AND checkout_secs IS NULL)
       ) AS invalid_punch,
       count(*) FILTER (checkout_secs < start_secs) AS overnight,
       count(*) FILTER (checkout_secs = start_secs) AS zero_length,
       count(*) FILTER (employees.employee_id IS NULL) AS unknown_employee,
       count(*) FILTER (employees.employee_id IS NOT NULL AND branch_id IS NULL) AS no_branch
FROM ${measured_timesheets}
LEFT JOIN employees USING (employee_id)
GROUP BY date
