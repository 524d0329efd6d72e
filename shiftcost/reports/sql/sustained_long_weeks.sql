WITH latest AS ${timesheets_upsert}, weeks AS (
    WITH timesheets AS (SELECT * FROM latest)
    SELECT employee_id, date_trunc('week', date)::DATE AS week_start, branch_id,
           sum(work_hours) AS hours
    FROM ${full_fact}
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, this.week_start, this.branch_id, count(*) AS weeks_worked,
       sum(earlier.hours) / 17 AS mean_weekly_hours
FROM weeks AS this
JOIN weeks AS earlier USING (employee_id)
WHERE this.week_start - earlier.week_start BETWEEN 0 AND 16 * 7
GROUP BY ALL
HAVING sum(earlier.hours) > 17 * 48
