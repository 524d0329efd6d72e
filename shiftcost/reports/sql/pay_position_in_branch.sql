SELECT employee_id, branch_id, salary, median(salary) OVER branch AS branch_median,
       salary / branch_median AS ratio_to_median,
       (rank() OVER by_pay - 1 + count(*) OVER by_pay) / 2 / count(*) OVER branch AS percentile
FROM employees
WHERE branch_id IS NOT NULL AND salary > 0
WINDOW branch AS (PARTITION BY branch_id), by_pay AS (PARTITION BY branch_id ORDER BY salary)
