WITH windows AS MATERIALIZED (
    SELECT *, unnest([7, 30, 90]) AS window_days FROM ${daily_fact} WHERE branch_id IS NOT NULL
), runs AS (
    SELECT *, date + unnest(generate_series(1, window_days))::INTEGER AS last_update FROM windows
), roster AS (
    SELECT window_days, last_update, branch_id, employee_id,
           coalesce(monthly_salary, 0) AS pay, coalesce(sum(work_hours), 0) AS hours
    FROM runs
    WHERE last_update <= (SELECT max(date) + 1 FROM timesheets)
    GROUP BY ALL
)
SELECT window_days, last_update, branch_id,
       sum(pay)::BIGINT AS monthly_salary, sum(hours)::DOUBLE AS work_hours,
       round_even(sum(pay) * window_days * 10000 / nullif(sum(hours) * 30 * 100, 0), 0) / 100
           AS salary_per_hour
FROM roster
GROUP BY window_days, last_update, branch_id
