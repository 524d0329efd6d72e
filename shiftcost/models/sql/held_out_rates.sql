SELECT branch_id,
       max(salary_per_hour) FILTER (last_update = DATE '2020-02-11') AS mtd_rate,
       max(salary_per_hour) FILTER (last_update = DATE '2020-03-01') AS final_rate
FROM ${all_snapshots}
WHERE kind = 'mtd'
GROUP BY branch_id
HAVING mtd_rate IS NOT NULL
