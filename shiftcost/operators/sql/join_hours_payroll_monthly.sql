SELECT year_month, branch_id, salary, work_hours FROM ${hourly_salary_monthly}
