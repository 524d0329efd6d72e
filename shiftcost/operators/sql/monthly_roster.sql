SELECT year_month, employee_id, branch_id, monthly_salary,
       date_trunc('month', min(date))::DATE AS month_start,
       count(*) AS shifts, count(DISTINCT date) AS days_worked, sum(work_hours) AS work_hours
FROM ${full_fact}
WHERE date IS NOT NULL
GROUP BY year_month, employee_id, branch_id, monthly_salary
