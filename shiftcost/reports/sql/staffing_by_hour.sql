SELECT branch_id, isodow(hour_start)::INTEGER AS weekday, hour(hour_start)::INTEGER AS hour_of_day,
       sum(secs)::BIGINT AS worked_secs, count(DISTINCT employee_id) AS employee_count,
       sum(secs) / sum(sum(secs)) OVER (PARTITION BY branch_id) AS share
FROM ${shift_hours}
GROUP BY branch_id, weekday, hour_of_day
