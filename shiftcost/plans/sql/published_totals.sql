-- The full refresh has seen timesheets, and the daily job has seen loaded, through last_run.
WITH published(table_name, year_month, pay, hours) AS (
    SELECT 'fact_timesheets_full', year_month, monthly_salary, work_hours FROM ${full_fact}
    UNION ALL
    SELECT 'hourly_salary_monthly', year_month, salary, work_hours FROM ${hourly_salary_monthly}
    UNION ALL
    SELECT * FROM (
        WITH timesheets AS (SELECT * FROM loaded)
        SELECT 'fact_timesheets_daily', strftime(date, '%Y-%m'), monthly_salary, work_hours
        FROM ${daily_fact}
        UNION ALL
        SELECT 'hourly_salary_' || kind, strftime(last_update, '%Y-%m'), monthly_salary, work_hours
        FROM ${all_snapshots}
        WHERE last_update <= (SELECT day FROM last_run)
    )
)
SELECT table_name, year_month, count(*) AS row_count, coalesce(sum(pay), 0)::BIGINT AS salary,
       coalesce(sum(hours::DECIMAL(18, 2)), 0)::DOUBLE AS work_hours
FROM published
GROUP BY ALL
