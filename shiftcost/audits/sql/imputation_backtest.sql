WITH shifts AS (
    SELECT *, strftime(date, '%Y-%m') AS year_month FROM ${branch_shifts}
), grouped AS (
    SELECT year_month, measured_secs AS secs,
           unnest(['date', 'branch_date', 'employee_month']) AS method,
           unnest([date::VARCHAR, branch_id || ' ' || date, employee_id::VARCHAR]) AS peers
    FROM shifts
), errors AS (
    SELECT *, (sum(secs) OVER same - secs) / nullif(count(*) OVER same - 1, 0) - secs AS miss
    FROM grouped
    WINDOW same AS (PARTITION BY method, year_month, peers)
)
SELECT year_month, method, count(*) AS shifts, avg(abs(miss)) AS mae_secs,
       sqrt(avg(miss * miss)) AS rmse_secs
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
