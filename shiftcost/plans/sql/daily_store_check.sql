-- Rows are only ever added here, so a date is stale exactly if it is due more of them.
WITH known_then AS (
    SELECT * FROM timesheets WHERE date < DATE '2020-03-01' AND received_at < TIMESTAMP '2020-03-01'
), stored AS (
    WITH timesheets AS (SELECT * FROM known_then)
    SELECT date, count(*) AS shifts, sum(work_hours) AS hours FROM ${daily_fact} GROUP BY date
), due AS (
    SELECT date, count(*) AS shifts, sum(work_hours) AS hours FROM ${daily_fact} GROUP BY date
)
SELECT date, coalesce(stored.shifts, 0) AS stored_rows,
       coalesce(stored.hours, 0)::DOUBLE AS stored_hours,
       due.shifts AS due_rows, coalesce(due.hours, 0)::DOUBLE AS due_hours,
       CASE stored_rows WHEN 0 THEN 'missing' WHEN due_rows THEN 'current' ELSE 'stale' END
           AS status
FROM due
LEFT JOIN stored USING (date)
WHERE date BETWEEN DATE '2019-07-01' AND DATE '2020-03-15'
