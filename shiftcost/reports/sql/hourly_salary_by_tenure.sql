SELECT year_month,
       if(hired_on IS NULL, -1,
          greatest(date_diff('month', hired_on, month_start) // 12, 0))::INTEGER
           AS tenure_years,
       count(*) AS employee_count, sum(monthly_salary)::BIGINT AS salary,
       sum(work_hours)::DOUBLE AS work_hours,
       round_even(sum(monthly_salary) * 10000 / nullif(sum(work_hours) * 100, 0), 0) / 100
           AS salary_per_hour
FROM ${monthly_roster}
JOIN ${employment} USING (employee_id)
GROUP BY year_month, tenure_years
