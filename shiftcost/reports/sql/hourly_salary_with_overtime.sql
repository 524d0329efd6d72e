WITH latest AS ${timesheets_upsert}, days AS (
    WITH timesheets AS (SELECT * FROM latest)
    SELECT year_month, branch_id, employee_id, monthly_salary, date,
           coalesce(sum(work_hours), 0) AS hours
    FROM ${full_fact}
    WHERE date IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
), booked AS (
    SELECT *, sum(hours) OVER (
        PARTITION BY employee_id, date_trunc('week', date) ORDER BY date
    ) AS so_far, greatest(so_far - 40, 0) - greatest(so_far - hours - 40, 0) AS overtime
    FROM days
), owed AS (
    SELECT year_month, branch_id, sum(overtime)::DOUBLE AS overtime_hours,
           sum(overtime::DOUBLE * monthly_salary) * 1.5 / (40 * 52 / 12) AS overtime_pay
    FROM booked
    GROUP BY ALL
)
SELECT *, (salary + overtime_pay) / nullif(work_hours, 0) AS cost_per_hour
FROM owed
JOIN ${hourly_salary_corrected} USING (year_month, branch_id)
