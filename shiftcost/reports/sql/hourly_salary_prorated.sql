WITH days AS (
    SELECT *, month_start + unnest(range(day(last_day(month_start))))::INTEGER AS day
    FROM ${monthly_roster}
    JOIN (SELECT employee_id, hired_on, left_on FROM ${employment}) USING (employee_id)
    WHERE branch_id IS NOT NULL
), people AS (
    SELECT year_month, branch_id, work_hours AS hours, monthly_salary * count(*) FILTER (
        day BETWEEN coalesce(hired_on, day) AND coalesce(left_on, day)
        AND day <= (SELECT max(date) FROM timesheets)
    ) AS salary_days, count(*) AS month_days
    FROM days
    GROUP BY year_month, branch_id, employee_id, monthly_salary, work_hours
)
SELECT year_month, branch_id, sum(salary_days) / month_days AS prorated_salary,
       sum(hours)::DOUBLE AS work_hours,
       round_even(prorated_salary * 10000 / nullif(sum(hours) * 100, 0), 0) / 100 AS salary_per_hour
FROM people
GROUP BY year_month, branch_id, month_days
