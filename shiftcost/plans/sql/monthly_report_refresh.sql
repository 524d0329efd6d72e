WITH earlier AS (
    SELECT * FROM timesheets WHERE received_at < TIMESTAMP '2020-03-01'
), before AS (
    WITH timesheets AS (SELECT * FROM earlier)
    SELECT * FROM ${hourly_salary_monthly}
)
SELECT year_month, branch_id, if(before.branch_id IS NULL, 'insert', 'update') AS change_type,
       before.salary AS old_salary, before.work_hours AS old_work_hours,
       before.salary_per_hour AS old_salary_per_hour,
       now.salary, now.work_hours, now.salary_per_hour
FROM ${hourly_salary_monthly} AS now
LEFT JOIN before USING (year_month, branch_id)
WHERE before.branch_id IS NULL
   OR before.salary IS DISTINCT FROM now.salary
   OR before.work_hours IS DISTINCT FROM now.work_hours
