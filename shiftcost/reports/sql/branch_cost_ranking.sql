WITH ranked AS (
    SELECT year_month, branch_id, salary_per_hour,
           rank() OVER (PARTITION BY year_month ORDER BY salary_per_hour DESC) AS cost_rank,
           median(salary_per_hour) OVER (PARTITION BY year_month) AS median_rate
    FROM ${hourly_salary_monthly}
    WHERE salary_per_hour IS NOT NULL
)
SELECT now.*, before.cost_rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS before
  ON before.branch_id = now.branch_id
 AND before.year_month = strftime((now.year_month || '-01')::DATE - 1, '%Y-%m')
