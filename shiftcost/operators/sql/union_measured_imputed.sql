SELECT timesheet_id, employee_id, date, coalesce(measured_secs, mean_secs) AS work_duration_secs,
       if(measured_secs IS NULL, 'imputed', 'measured') AS origin
FROM ${measured_timesheets}
JOIN ${batch_mean_duration} USING (date)
