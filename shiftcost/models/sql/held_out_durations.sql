WITH later AS (
    SELECT *, avg(measured_secs) OVER (PARTITION BY date) AS baseline_secs
    FROM ${measured_timesheets}
    WHERE date >= DATE '2020-02-01'
)
SELECT employee_id, date, avg(measured_secs) AS actual_secs, baseline_secs
FROM later
WHERE employee_id IS NOT NULL
GROUP BY ALL
