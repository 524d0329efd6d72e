-- A null first or last day sets no bound.
SELECT employee_id, branch_id, salary, parsed.join_date AS hired_on,
       if(parsed.resign_date < parsed.join_date, NULL, parsed.resign_date) AS left_on
FROM employees
JOIN ${parse_dates} AS parsed USING (employee_id)
