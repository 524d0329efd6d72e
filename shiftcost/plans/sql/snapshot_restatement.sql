WITH loaded AS (
    SELECT * FROM timesheets WHERE date BETWEEN DATE '2019-07-01' AND DATE '2020-02-29'
), before AS (
    WITH timesheets AS (SELECT * FROM loaded WHERE received_at < TIMESTAMP '2020-03-01')
    SELECT * FROM ${all_snapshots}
), now AS (
    WITH timesheets AS (SELECT * FROM loaded)
    SELECT * FROM ${all_snapshots} WHERE last_update <= DATE '2020-03-01'
)
SELECT kind, last_update, branch_id,
       if(before.branch_id IS NULL, 'insert', 'update') AS change_type,
       before.monthly_salary AS old_monthly_salary, before.work_hours AS old_work_hours,
       before.salary_per_hour AS old_salary_per_hour,
       now.monthly_salary, now.work_hours, now.salary_per_hour
FROM now
LEFT JOIN before USING (kind, last_update, branch_id)
WHERE before.monthly_salary IS DISTINCT FROM now.monthly_salary
   OR before.work_hours IS DISTINCT FROM now.work_hours
