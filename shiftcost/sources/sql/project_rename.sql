SELECT employe_id AS employee_id, branch_id, salary, join_date, resign_date FROM employee_export
