-- Durations are held in hundredths of a second, so that rounding half-up is integer arithmetic.
WITH filled AS (
    SELECT *, salary AS monthly_salary, coalesce(
        measured_secs * 100,
        (200 * sum(measured_secs) OVER same_date + count(measured_secs) OVER same_date)
            // if(date IS NULL, NULL, nullif(2 * count(measured_secs) OVER same_date, 0))
    )::BIGINT AS centisecs
    FROM ${measured_timesheets}
    JOIN employees USING (employee_id)
    WINDOW same_date AS (PARTITION BY date)
)
SELECT timesheet_id, employee_id, branch_id, monthly_salary, date, checkin, checkout,
       strftime(date, '%Y-%m') AS year_month, measured_secs,
       centisecs / 100 AS work_duration_secs,
       (((centisecs + 1800) // 3600)::INTEGER * 0.01)::DECIMAL(9, 2) AS work_hours
FROM filled
