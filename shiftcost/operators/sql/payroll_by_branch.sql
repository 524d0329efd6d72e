SELECT year_month, branch_id, salary FROM ${hourly_salary_monthly}
