-- printf rounds a double by its exact binary value.
WITH filled AS (
    SELECT *, coalesce(
        measured_secs,
        round_even(sum(measured_secs) OVER same_date / count(measured_secs) OVER same_date * 100, 0)
            / 100
    ) AS work_duration_secs
    FROM ${measured_timesheets}
    WHERE date IS NOT NULL
    WINDOW same_date AS (PARTITION BY date)
)
SELECT timesheet_id, employee_id, branch_id, salary AS monthly_salary, date,
       year(date)::INTEGER AS year, month(date)::INTEGER AS month, checkin, checkout,
       work_duration_secs, printf('%.2f', work_duration_secs / 3600)::DECIMAL(9, 2) AS work_hours
FROM filled
LEFT JOIN employee_export ON employe_id = employee_id
