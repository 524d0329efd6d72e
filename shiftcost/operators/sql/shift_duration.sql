SELECT timesheet_id, employee_id, date, checkin, checkout, measured_secs FROM ${measured_timesheets}
