SELECT * FROM ${join_hours_payroll_monthly} WHERE salary IS NOT NULL OR work_hours IS NOT NULL
