SELECT timesheet_id, first(employee_id ORDER BY received_at, employee_id NULLS LAST) AS employee_id,
       min(received_at) AS first_seen, first_seen + INTERVAL 72 HOUR AS deadline,
       min(received_at) FILTER (measured_secs IS NOT NULL) AS resolved_at
FROM ${measured_timesheets}
GROUP BY timesheet_id
HAVING coalesce(resolved_at > deadline, true)
   AND deadline < (SELECT max(received_at) FROM timesheets)
