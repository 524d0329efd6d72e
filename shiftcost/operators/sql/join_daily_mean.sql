SELECT timesheet_id, employee_id, date, measured_secs, mean_secs_known AS mean_secs
FROM ${measured_timesheets}
JOIN employees USING (employee_id)
LEFT JOIN ${daily_mean_duration} USING (date)
