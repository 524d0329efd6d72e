-- Whoever is a leaver at the earlier cut-off is one at the later as well.
WITH leavers AS (
    SELECT employee_id, true AS erased
    FROM ${employment}
    ANTI JOIN (SELECT * FROM timesheets WHERE date >= DATE '2020-01-01') USING (employee_id)
    WHERE left_on < DATE '2020-01-01'
), counts AS (
    SELECT year_month, branch_id, count(DISTINCT employee_id) FILTER (erased) AS erased_employees,
           count(erased) AS erased_shifts, count(*) - count(erased) AS kept_shifts
    FROM ${full_fact}
    LEFT JOIN leavers USING (employee_id)
    GROUP BY ALL
)
SELECT * FROM ${hourly_salary_monthly} JOIN counts USING (year_month, branch_id)
