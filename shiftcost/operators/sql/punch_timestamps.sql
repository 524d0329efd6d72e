SELECT timesheet_id, employee_id,
       date + to_seconds(start_secs) AS checkin_ts,
       date + to_seconds(checkout_secs) AS checkout_ts,
       checkout_ts + to_days((checkout_ts < checkin_ts)::INTEGER) AS shift_end_ts,
       date_diff('second', checkin_ts, shift_end_ts) AS duration_secs
FROM ${measured_timesheets}
