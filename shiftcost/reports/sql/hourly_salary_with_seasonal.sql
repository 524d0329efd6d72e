WITH regular AS ${daily_fact}, seasonal AS (
    WITH timesheets AS (SELECT * FROM ${scan_timesheets_csv} WHERE accepted), employee_export AS (
        SELECT employee_id AS employe_id, branch_id, salary
        FROM ${scan_employees_csv}
        WHERE accepted
    )
    SELECT * FROM ${daily_fact}
), people AS (
    SELECT strftime(date, '%Y-%m') AS year_month, branch_id, staff, employee_id, monthly_salary,
           sum(work_hours) AS hours
    FROM (SELECT *, 'regular' AS staff FROM regular UNION ALL SELECT *, 'seasonal' FROM seasonal)
    WHERE branch_id IS NOT NULL
    GROUP BY ALL
), branches AS (
    SELECT year_month, branch_id, staff, sum(monthly_salary)::BIGINT AS salary,
           (sum(hours) * 100)::BIGINT AS hundredths
    FROM people
    GROUP BY ALL
)
SELECT year_month, branch_id, staff, salary, hundredths / 100 AS work_hours,
       round_even(salary * 10000 / nullif(hundredths, 0), 0) / 100 AS salary_per_hour,
       hundredths / nullif(sum(hundredths) OVER together, 0) AS hours_share,
       round_even(sum(salary) OVER together * 10000 / nullif(sum(hundredths) OVER together, 0), 0)
           / 100 AS blended_rate
FROM branches
WINDOW together AS (PARTITION BY year_month, branch_id)
