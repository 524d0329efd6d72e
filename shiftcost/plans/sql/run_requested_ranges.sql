WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY request_id, run_date) AS turn
    FROM ${run_date_spine}
    WHERE status = 'ok'
), last_runs AS (
    SELECT * FROM runs QUALIFY turn = max(turn) OVER (PARTITION BY run_date)
), windows AS (
    SELECT turn, run_date AS last_update, work_date AS date_end, unnest(['mtd', 'l30d']) AS kind,
           unnest([month_start, l30d_start]) AS date_start
    FROM last_runs
), stored AS (
    SELECT work_date AS date, min(turn) AS stored_in FROM runs GROUP BY work_date
), roster AS (
    SELECT kind, last_update, branch_id, date_start, date_end, employee_id,
           coalesce(monthly_salary, 0) AS pay, coalesce(sum(work_hours), 0) AS hours
    FROM windows
    JOIN stored ON date BETWEEN date_start AND date_end AND stored_in <= turn
    JOIN ${daily_fact} USING (date)
    WHERE branch_id IS NOT NULL
    GROUP BY ALL
)
SELECT kind, last_update, branch_id, date_start, date_end,
       sum(pay)::BIGINT AS monthly_salary, sum(hours)::DOUBLE AS work_hours,
       round_even(sum(pay) * 10000 / nullif(sum(hours) * 100, 0), 0) / 100 AS salary_per_hour
FROM roster
GROUP BY ALL
