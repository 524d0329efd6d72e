SELECT * FROM ${hourly_salary_corrected}
