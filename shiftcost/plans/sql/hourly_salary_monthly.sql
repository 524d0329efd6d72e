SELECT year_month, branch_id, sum(monthly_salary)::BIGINT AS salary,
       sum(work_hours)::DOUBLE AS work_hours,
       round_even(sum(monthly_salary) * 10000 / nullif(sum(work_hours) * 100, 0), 0) / 100
           AS salary_per_hour
FROM ${monthly_roster}
WHERE branch_id IS NOT NULL
GROUP BY year_month, branch_id
