WITH days AS (
    SELECT branch_id, date, sum(work_hours) AS hours FROM ${full_fact} GROUP BY ALL
), branches AS (
    SELECT branch_id,
           coalesce(sum(hours) FILTER (date >= DATE '2020-02-03'), 0) / 28 AS baseline_hours
    FROM days
    WHERE branch_id IS NOT NULL AND date < DATE '2020-03-02'
    GROUP BY branch_id
), horizon AS (
    SELECT *, DATE '2020-03-02' + unnest(range(14))::INTEGER AS date FROM branches
)
SELECT branch_id, date, coalesce(hours, 0)::DOUBLE AS actual_hours, baseline_hours
FROM horizon
LEFT JOIN days USING (branch_id, date)
