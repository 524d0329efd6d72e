SELECT date + 1 AS run_date, count(*) AS row_count, date AS work_date,
       date_trunc('month', date)::DATE AS month_start, date - 29 AS l30d_start,
       strftime(date, '%Y-%m') AS year_month, strftime(date + 1, '%Y%m%d') AS run_key
FROM timesheets
WHERE date IS NOT NULL
GROUP BY date
