WITH shifts AS (
    SELECT shift.employee_id, date, branch_id, salary, coalesce(
        measured_secs * 100,
        (200 * sum(measured_secs) OVER same_date + count(measured_secs) OVER same_date)
            // nullif(2 * count(measured_secs) OVER same_date, 0)
    ) AS centisecs
    FROM ${measured_timesheets} AS shift
    JOIN ${employee_salary_history} AS period ON period.employee_id = shift.employee_id
    WHERE date >= coalesce(valid_from, date) AND date < coalesce(valid_to, date + 1)
    WINDOW same_date AS (PARTITION BY date)
), days AS (
    SELECT strftime(date, '%Y-%m') AS year_month, branch_id,
           salary / count(*) OVER (PARTITION BY employee_id, year_month) AS charge,
           sum((centisecs + 1800) // 3600) AS hundredths
    FROM shifts
    GROUP BY employee_id, date, branch_id, salary
)
SELECT year_month, branch_id, fsum(charge) AS salary, sum(hundredths) / 100 AS work_hours,
       round_even(fsum(charge) * 10000 / nullif(sum(hundredths), 0), 0) / 100 AS salary_per_hour
FROM days
WHERE branch_id IS NOT NULL
GROUP BY ALL
