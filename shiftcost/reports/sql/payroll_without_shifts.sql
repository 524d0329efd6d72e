WITH worked AS (
    SELECT DISTINCT employee_id, date_trunc('month', date)::DATE AS month
    FROM timesheets
    WHERE date IS NOT NULL
), months AS (
    SELECT *, unnest((SELECT list(DISTINCT month) FROM worked)) AS month FROM ${employment}
)
SELECT strftime(month, '%Y-%m') AS year_month, branch_id, count(*) AS employed,
       coalesce(sum(salary), 0)::BIGINT AS employed_salary,
       count(*) FILTER (worked.month IS NULL) AS without_shifts,
       coalesce(sum(salary) FILTER (worked.month IS NULL), 0)::BIGINT AS salary_left_out
FROM months
LEFT JOIN worked USING (employee_id, month)
WHERE branch_id IS NOT NULL
  AND coalesce(hired_on <= last_day(month), true) AND coalesce(left_on >= month, true)
GROUP BY ALL
