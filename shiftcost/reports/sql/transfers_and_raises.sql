WITH periods AS ${employee_salary_history}
SELECT strftime(new.valid_from, '%Y-%m') AS year_month,
       old.branch_id AS from_branch_id, new.branch_id AS to_branch_id, count(*) AS moves,
       count(*) FILTER (new.salary > old.salary) AS raises,
       count(*) FILTER (new.salary < old.salary) AS cuts,
       coalesce(sum(new.salary - old.salary), 0)::BIGINT AS salary_change
FROM periods AS old
JOIN periods AS new ON new.employee_id = old.employee_id AND new.valid_from = old.valid_to
GROUP BY ALL
