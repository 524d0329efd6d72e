WITH days AS (
    SELECT employee_id, date,
           date - (dense_rank() OVER (PARTITION BY employee_id ORDER BY date))::INTEGER AS streak
    FROM timesheets
    WHERE employee_id IS NOT NULL AND date IS NOT NULL
), streaks AS (
    SELECT employee_id, min(date) AS first_date, max(date) AS last_date
    FROM days
    GROUP BY employee_id, streak
)
SELECT *, (last_date - first_date + 1)::INTEGER AS streak_days,
       (lead(first_date) OVER (PARTITION BY employee_id ORDER BY first_date)
           - last_date - 1)::INTEGER
           AS days_off_after
FROM streaks
QUALIFY streak_days >= 7
