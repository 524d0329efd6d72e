SELECT DISTINCT employee_id, date, start_secs, measured_secs,
       date + to_seconds(start_secs) AS start_ts,
       date + to_seconds(start_secs + measured_secs) AS end_ts
FROM ${measured_timesheets}
WHERE employee_id IS NOT NULL AND date IS NOT NULL AND measured_secs IS NOT NULL
