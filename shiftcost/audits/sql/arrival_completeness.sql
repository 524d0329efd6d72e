SELECT strftime(date, '%Y-%m') AS year_month, (received_at::DATE - date)::INTEGER AS lag_days,
       count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY year_month ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY year_month) AS share_arrived
FROM timesheets
WHERE date IS NOT NULL
GROUP BY year_month, lag_days
