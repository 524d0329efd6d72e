-- Durations are held in hundredths of a second, so that rounding half-up is integer arithmetic.
WITH filled AS (
    SELECT *, coalesce(
        measured_secs * 100,
        (200 * sum(measured_secs) OVER same_date + count(measured_secs) OVER same_date)
            // nullif(2 * count(measured_secs) OVER same_date, 0)
    )::BIGINT AS centisecs
    FROM ${measured_timesheets}
    JOIN employees USING (employee_id)
    JOIN (VALUES (1), (3), (7), (14), (30)) AS vintages(days_after)
        ON received_at::DATE <= last_day(date) + days_after
    WHERE last_day(date) + days_after <= (SELECT max(received_at)::DATE FROM timesheets)
    WINDOW same_date AS (PARTITION BY days_after, date)
), people AS (
    SELECT strftime(date, '%Y-%m') AS year_month, branch_id, days_after, employee_id, salary,
           sum((centisecs + 1800) // 3600) AS hundredths
    FROM filled
    GROUP BY ALL
), rates AS (
    SELECT year_month, branch_id, days_after, sum(salary)::BIGINT AS salary,
           sum(hundredths) / 100 AS work_hours,
           round_even(sum(salary) * 10000 / nullif(sum(hundredths), 0), 0) / 100 AS salary_per_hour
    FROM people
    GROUP BY ALL
)
SELECT rates.*, latest.salary_per_hour AS latest_rate,
       latest.salary_per_hour / nullif(rates.salary_per_hour, 0) - 1 AS revision
FROM rates
JOIN ${hourly_salary_monthly} AS latest USING (year_month, branch_id)
