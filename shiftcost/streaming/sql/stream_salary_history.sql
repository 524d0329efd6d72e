SELECT * FROM ${employee_salary_history}
