WITH on_time AS (
    SELECT * FROM timesheets WHERE received_at::DATE <= date + 1
), published AS (
    WITH timesheets AS (SELECT * FROM on_time)
    SELECT * FROM ${all_snapshots}
)
SELECT last_update, branch_id, published.monthly_salary AS published_salary,
       published.work_hours AS published_hours, published.salary_per_hour AS published_rate,
       restated.monthly_salary AS restated_salary, restated.work_hours AS restated_hours,
       restated.salary_per_hour AS restated_rate
FROM ${all_snapshots} AS restated
LEFT JOIN published USING (kind, last_update, branch_id)
WHERE kind = 'l30d' AND last_update BETWEEN DATE '2019-07-02' AND DATE '2020-03-16'
