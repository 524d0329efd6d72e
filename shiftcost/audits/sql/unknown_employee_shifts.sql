SELECT employee_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(measured_secs), 0)::BIGINT AS measured_secs,
       EXISTS (SELECT 1 FROM employee_export WHERE employe_id = employee_id) AS in_export
FROM ${measured_timesheets}
ANTI JOIN employees USING (employee_id)
WHERE employee_id IS NOT NULL
GROUP BY employee_id
