WITH worked AS (
    SELECT DISTINCT employee_id, date FROM timesheets
    WHERE employee_id IS NOT NULL AND date IS NOT NULL
), spans AS (
    SELECT employee_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM worked
    GROUP BY employee_id
), days AS (
    SELECT employee_id, worked.date IS NULL AS is_absent,
           count(worked.date) OVER (PARTITION BY employee_id ORDER BY date) AS shifts_so_far,
           2 * count(worked.date) OVER weekday > count(*) OVER weekday AS is_expected
    FROM spans
    LEFT JOIN worked USING (employee_id, date)
    WHERE date IN (SELECT date FROM timesheets)
    WINDOW weekday AS (PARTITION BY employee_id, isodow(date))
)
SELECT employee_id, count(*) AS expected_days, count(*) FILTER (is_absent) AS absent_days,
       count(DISTINCT shifts_so_far) FILTER (is_absent) AS spells,
       spells * spells * absent_days AS bradford_factor
FROM days
WHERE is_expected
GROUP BY employee_id
