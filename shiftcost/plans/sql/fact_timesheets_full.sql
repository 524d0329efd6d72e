SELECT timesheet_id, employee_id, branch_id, monthly_salary, date, checkin, checkout,
       work_duration_secs, work_hours::DOUBLE AS work_hours
FROM ${full_fact}
