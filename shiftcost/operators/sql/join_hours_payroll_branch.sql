SELECT branch_id, monthly_salary, l30d_work_hours FROM ${hourly_salary_l30d}
