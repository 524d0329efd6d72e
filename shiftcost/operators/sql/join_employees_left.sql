SELECT employee_id, timesheet_id, date, checkin, checkout, branch_id, salary AS monthly_salary
FROM timesheets
LEFT JOIN employee_export ON employe_id = employee_id
