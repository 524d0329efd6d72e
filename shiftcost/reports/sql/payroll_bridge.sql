WITH paid AS (
    SELECT DISTINCT employee_id, date_trunc('month', date)::DATE AS month
    FROM timesheets
    WHERE date IS NOT NULL
), paid_before AS (
    SELECT employee_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM paid
), people AS (
    SELECT month, branch_id, coalesce(salary, 0) AS pay,
           paid.month IS NOT NULL AS now, paid_before.month IS NOT NULL AS before,
           month = min(month) OVER (PARTITION BY employee_id) AS is_new,
           coalesce(left_on < month, false) AS has_left
    FROM paid
    FULL JOIN paid_before USING (employee_id, month)
    JOIN ${employment} USING (employee_id)
    WHERE branch_id IS NOT NULL AND month <= (SELECT max(date) FROM timesheets)
)
SELECT strftime(month, '%Y-%m') AS year_month, branch_id,
       sum(if(before, pay, 0))::BIGINT AS opening,
       sum(if(NOT before AND is_new, pay, 0))::BIGINT AS hired,
       sum(if(NOT before AND NOT is_new, pay, 0))::BIGINT AS returned,
       sum(if(NOT now AND has_left, pay, 0))::BIGINT AS resigned,
       sum(if(NOT now AND NOT has_left, pay, 0))::BIGINT AS idle,
       sum(if(now, pay, 0))::BIGINT AS closing
FROM people
WHERE month > (SELECT min(date) FROM timesheets)
GROUP BY ALL
