SELECT branch_id, monthly_salary, l30d_work_hours, 'l30d' AS kind, last_update, date_start, date_end
FROM ${hourly_salary_l30d}
