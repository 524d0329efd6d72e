SELECT timesheet_id, employee_id, date, strftime(date, '%Y-%m') AS year_month,
       strftime(date, '%Y-%m-%d') AS day_key, strftime(date + 1, '%Y%m%d') AS run_key
FROM timesheets
