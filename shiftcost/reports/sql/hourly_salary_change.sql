WITH usable AS (
    SELECT *, (year_month || '-01')::DATE AS month_start
    FROM ${hourly_salary_monthly}
    WHERE salary IS NOT NULL AND work_hours > 0
)
SELECT now.year_month, now.branch_id, now.salary / now.work_hours AS rate,
       before.salary / before.work_hours AS previous_rate,
       (now.salary - before.salary) / before.work_hours AS payroll_effect,
       rate - now.salary / before.work_hours AS hours_effect
FROM usable AS now
JOIN usable AS before
  ON before.branch_id = now.branch_id AND before.month_start = now.month_start - INTERVAL 1 MONTH
