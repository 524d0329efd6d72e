-- Every shift is copied into the window of each run date that sees it.
WITH runs AS (
    SELECT *, date + unnest(range(1, 32))::INTEGER AS last_update
    FROM fact
    WHERE branch_id IS NOT NULL
), windows AS (
    SELECT *, unnest(['mtd', 'l30d']) AS kind,
           unnest([date_trunc('month', last_update - 1)::DATE, last_update - 30]) AS date_start
    FROM runs
), roster AS (
    SELECT kind, last_update, branch_id, date_start, employee_id,
           coalesce(monthly_salary, 0) AS pay, coalesce(sum(work_hours), 0) AS hours
    FROM windows
    WHERE date >= date_start
    GROUP BY ALL
)
SELECT kind, last_update, branch_id, date_start, last_update - 1 AS date_end,
       sum(pay)::BIGINT AS monthly_salary, sum(hours)::DOUBLE AS work_hours,
       round_even(sum(pay) * 10000 / nullif(sum(hours) * 100, 0), 0) / 100 AS salary_per_hour
FROM roster
GROUP BY ALL
