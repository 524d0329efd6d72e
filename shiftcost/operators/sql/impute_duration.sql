SELECT timesheet_id, employee_id, date, measured_secs, work_duration_secs FROM ${full_fact}
