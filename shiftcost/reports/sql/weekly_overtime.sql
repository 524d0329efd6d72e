WITH latest AS ${timesheets_upsert}, weeks AS (
    WITH timesheets AS (SELECT * FROM latest)
    SELECT date_trunc('week', date)::DATE AS week_start, branch_id, employee_id,
           coalesce(sum(work_hours), 0) AS hours
    FROM ${full_fact}
    WHERE date IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, branch_id, count(*) AS employee_count,
       count(*) FILTER (hours > 40) AS employees_over, sum(hours)::DOUBLE AS work_hours,
       sum(greatest(hours - 40, 0))::DOUBLE AS overtime_hours
FROM weeks
GROUP BY ALL
