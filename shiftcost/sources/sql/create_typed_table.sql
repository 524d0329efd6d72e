SELECT * FROM employees
