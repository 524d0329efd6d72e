WITH people AS (
    SELECT strftime(date, '%Y-%m') AS year_month, branch_id, employee_id,
           sum(measured_secs) AS worked,
           sum((start_secs + measured_secs + 450) // 900 - (start_secs + 450) // 900) * 900 AS paid
    FROM ${branch_shifts}
    GROUP BY ALL
)
SELECT year_month, branch_id, count(*) AS employee_count,
       count(*) FILTER (paid < worked) AS employees_losing, sum(worked)::BIGINT AS measured_secs,
       sum(greatest(paid - worked, 0))::BIGINT AS gained_secs,
       sum(greatest(worked - paid, 0))::BIGINT AS lost_secs
FROM people
GROUP BY ALL
