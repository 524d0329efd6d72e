SELECT year_month, employee_id, branch_id, monthly_salary, shifts, days_worked,
       work_hours::DOUBLE AS work_hours,
       round_even(monthly_salary * 1e4 / nullif(work_hours * 100, 0), 0) / 100 AS salary_per_hour
FROM ${monthly_roster}
