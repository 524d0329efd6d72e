SELECT date_start, date_end, branch_id, monthly_salary, work_hours AS l30d_work_hours,
       salary_per_hour AS l30d_salary_per_hour, last_update
FROM ${all_snapshots}
WHERE kind = 'l30d' AND last_update = DATE '2020-02-11'
