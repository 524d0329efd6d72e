SELECT timesheet_id, employee_id, date, checkin, checkout
FROM ${measured_timesheets}
WHERE measured_secs IS NOT NULL
