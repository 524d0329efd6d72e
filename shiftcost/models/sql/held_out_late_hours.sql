WITH earlier AS (
    SELECT * FROM timesheets WHERE received_at < TIMESTAMP '2020-02-11'
), received AS (
    WITH timesheets AS (SELECT * FROM earlier)
    SELECT * FROM ${hourly_salary_l30d}
)
SELECT branch_id, coalesce(received.l30d_work_hours, 0) AS received_hours,
       coalesce(final.l30d_work_hours, 0) AS final_hours
FROM (SELECT DISTINCT branch_id FROM employee_export WHERE branch_id IS NOT NULL)
LEFT JOIN received USING (branch_id)
LEFT JOIN ${hourly_salary_l30d} AS final USING (branch_id)
