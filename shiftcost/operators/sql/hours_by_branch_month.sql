SELECT year_month, branch_id, work_hours FROM ${hourly_salary_monthly}
