WITH days AS (
    SELECT branch_id, date, count(*) AS shifts, count(measured_secs) AS complete,
           count(*) - count(measured_secs) AS incomplete_shifts
    FROM ${measured_timesheets}
    JOIN employees USING (employee_id)
    WHERE date IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (coalesce(sum(incomplete_shifts) OVER other_dates, 0) + 1)
        / (coalesce(sum(shifts) OVER other_dates, 0) + 2) AS usual_share
    FROM days
    WINDOW other_dates AS (
        PARTITION BY branch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT branch_id, date, shifts, incomplete_shifts, usual_share,
       incomplete_shifts * ln(greatest(incomplete_shifts, 1) / shifts / usual_share)
           + complete * ln(greatest(complete, 1) / shifts / (1 - usual_share)) AS evidence
FROM compared
WHERE incomplete_shifts > shifts * usual_share AND evidence > ln(100000)
