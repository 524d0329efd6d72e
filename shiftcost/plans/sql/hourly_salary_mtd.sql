SELECT year(date_end)::INTEGER AS year, month(date_end)::INTEGER AS month, branch_id,
       monthly_salary, work_hours, salary_per_hour, last_update
FROM ${all_snapshots}
WHERE kind = 'mtd' AND last_update = DATE '2020-02-11'
