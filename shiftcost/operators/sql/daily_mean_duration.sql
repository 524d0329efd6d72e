WITH shifts AS (
    SELECT date, measured_secs AS secs,
           if(employee_id IN (SELECT employee_id FROM employees), measured_secs, NULL) AS known
    FROM ${measured_timesheets}
    WHERE date IS NOT NULL
)
SELECT date, count(secs) AS shifts_all,
       round_even(sum(secs) / count(secs) * 100, 0) / 100 AS mean_secs_all,
       count(known) AS shifts_known,
       (200 * sum(known) + count(known)) // nullif(2 * count(known), 0) / 100 AS mean_secs_known
FROM shifts
GROUP BY date
