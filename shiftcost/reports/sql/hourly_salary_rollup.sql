WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS grain, unnest([
        year_month, year_month[:4] || '-Q' || quarter(month_start), year_month[:4]
    ]) AS period
    FROM ${monthly_roster}
    WHERE branch_id IS NOT NULL
)
SELECT grain, period, branch_id, sum(monthly_salary)::BIGINT AS salary,
       sum(work_hours)::DOUBLE AS work_hours,
       round_even(sum(monthly_salary) * 10000 / nullif(sum(work_hours) * 100, 0), 0) / 100
           AS salary_per_hour
FROM periods
GROUP BY grain, period, ROLLUP (branch_id)
