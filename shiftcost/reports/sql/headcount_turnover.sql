WITH months AS (
    SELECT *,
           unnest(generate_series(DATE '2019-07-01', DATE '2020-03-01', INTERVAL 1 MONTH)) AS month
    FROM ${employment}
    WHERE branch_id IS NOT NULL
)
SELECT strftime(month, '%Y-%m') AS year_month, branch_id,
       count(*) FILTER (coalesce(hired_on < month, true) AND coalesce(left_on >= month, true))
           AS opening,
       count(*) FILTER (date_trunc('month', hired_on) = month) AS hires,
       count(*) FILTER (date_trunc('month', left_on) = month) AS leavers,
       opening + hires - leavers AS closing,
       leavers / nullif((opening + closing) / 2, 0) AS turnover
FROM months
GROUP BY month, branch_id
