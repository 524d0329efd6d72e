SELECT * FROM ${hourly_salary_monthly}
