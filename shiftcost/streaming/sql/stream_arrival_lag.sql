SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) - count(date) AS undated_rows,
       count(*) FILTER (received_at::DATE - date > 1) AS late_rows,
       max(received_at::DATE - date)::INTEGER AS max_lag_days,
       count(DISTINCT date) FILTER (received_at::DATE - date > 1) AS dates_to_reload
FROM timesheets
GROUP BY ALL
