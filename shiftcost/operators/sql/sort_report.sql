SELECT * FROM ${hourly_salary_monthly} ORDER BY year_month, branch_id
