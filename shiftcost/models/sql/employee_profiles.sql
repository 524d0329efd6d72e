SELECT employee_id, avg(cos(start_secs / 86400 * 2 * pi())) AS start_cos,
       avg(sin(start_secs / 86400 * 2 * pi())) AS start_sin,
       avg(measured_secs) / 14400 AS length_units
FROM ${measured_timesheets}
WHERE employee_id IS NOT NULL AND measured_secs IS NOT NULL
GROUP BY employee_id
