SELECT DISTINCT timesheet_id, employee_id, date, branch_id,
       if(date < hired_on, 'before_join', 'after_resign') AS reason,
       if(date < hired_on, hired_on - date, date - left_on)::INTEGER AS days_outside
FROM timesheets
JOIN ${employment} USING (employee_id)
WHERE date < hired_on OR date > left_on
