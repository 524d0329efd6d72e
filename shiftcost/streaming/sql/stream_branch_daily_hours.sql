SELECT branch_id, date, count(*) AS shifts, count(*) - count(measured_secs) AS incomplete_shifts,
       count(DISTINCT employee_id) AS employee_count,
       coalesce(sum(measured_secs), 0)::BIGINT AS measured_secs, max(received_at) AS last_received
FROM ${measured_timesheets}
JOIN employees USING (employee_id)
WHERE branch_id IS NOT NULL AND date IS NOT NULL
GROUP BY branch_id, date
