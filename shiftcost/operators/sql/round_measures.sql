SELECT timesheet_id, measured_secs, (measured_secs + 18) // 36 / 100 AS hours_half_up,
       printf('%.2f', measured_secs / 3600)::DOUBLE AS hours_binary,
       round_even(measured_secs / 3600 * 100, 0) / 100 AS hours_scaled
FROM ${measured_timesheets}
WHERE measured_secs IS NOT NULL
