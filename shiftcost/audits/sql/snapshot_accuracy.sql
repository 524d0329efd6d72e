WITH rates AS (
    SELECT *, last_day(date_end) AS month_end
    FROM ${all_snapshots}
    WHERE date_trunc('month', date_end) >= (SELECT min(date) FROM timesheets)
      AND month_end <= (SELECT max(date) FROM timesheets)
      AND salary_per_hour IS NOT NULL
), finals AS (
    SELECT branch_id, month_end, salary_per_hour AS final
    FROM rates
    WHERE kind = 'mtd' AND date_end = month_end AND salary_per_hour > 0
)
SELECT kind, day(date_end)::INTEGER AS day_of_month, count(*) AS comparisons,
       avg(abs(salary_per_hour - final) / final) AS mean_error,
       median(abs(salary_per_hour - final) / final) AS median_error
FROM rates
JOIN finals USING (branch_id, month_end)
GROUP BY ALL
