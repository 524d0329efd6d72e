SELECT timesheet_id, employee_id, date, work_duration_secs, work_hours::DOUBLE AS work_hours
FROM ${full_fact}
