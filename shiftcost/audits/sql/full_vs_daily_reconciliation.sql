WITH daily AS (
    SELECT *, strftime(date_end, '%Y-%m') AS year_month
    FROM ${all_snapshots}
    WHERE kind = 'mtd' AND day(last_update) = 1
)
SELECT year_month, branch_id, report.salary AS full_salary, report.work_hours AS full_hours,
       report.salary_per_hour AS full_rate, daily.monthly_salary AS daily_salary,
       daily.work_hours AS daily_hours, daily.salary_per_hour AS daily_rate,
       CASE WHEN daily.branch_id IS NULL THEN 'full_only'
            WHEN report.branch_id IS NULL THEN 'daily_only'
            WHEN full_salary = daily_salary AND full_hours = daily_hours THEN 'equal'
            ELSE 'differs' END AS status
FROM ${hourly_salary_monthly} AS report
FULL JOIN daily USING (year_month, branch_id)
