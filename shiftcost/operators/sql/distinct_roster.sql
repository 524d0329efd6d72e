SELECT year_month, branch_id, employee_id, monthly_salary FROM ${monthly_roster}
