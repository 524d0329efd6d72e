SELECT branch_id, l30d_work_hours FROM ${hourly_salary_l30d}
