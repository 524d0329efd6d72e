SELECT year_month, branch_id,
       (row_number() OVER (
           PARTITION BY year_month, branch_id
           ORDER BY monthly_salary / (work_hours * 100) DESC, employee_id
       ))::INTEGER AS place,
       employee_id, work_hours::DOUBLE AS work_hours,
       monthly_salary / work_hours::DOUBLE AS salary_per_hour,
       monthly_salary / sum(monthly_salary) OVER (PARTITION BY year_month, branch_id)
           AS payroll_share
FROM ${monthly_roster}
WHERE branch_id IS NOT NULL AND monthly_salary > 0 AND work_hours > 0
QUALIFY place <= 3
