SELECT timesheet_id, employee_id, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month
FROM timesheets
