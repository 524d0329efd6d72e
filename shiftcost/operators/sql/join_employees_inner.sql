SELECT employee_id, timesheet_id, date, checkin, checkout, branch_id, salary AS monthly_salary
FROM timesheets
JOIN employees USING (employee_id)
