WITH origins AS (
    SELECT year_month, branch_id, count(measured_secs) AS measured_shifts,
           count(work_hours) - count(measured_secs) AS imputed_shifts,
           count(*) - count(work_hours) AS unfilled_shifts,
           coalesce(sum(work_hours) FILTER (measured_secs IS NOT NULL), 0) AS measured,
           coalesce(sum(work_hours) FILTER (measured_secs IS NULL), 0) AS imputed
    FROM ${full_fact}
    GROUP BY year_month, branch_id
)
SELECT year_month, branch_id, measured_shifts, imputed_shifts, unfilled_shifts,
       measured::DOUBLE AS measured_hours, imputed::DOUBLE AS imputed_hours, salary_per_hour,
       round_even(salary * 1e4 / nullif(measured * 100, 0), 0) / 100 AS measured_only_rate
FROM origins
JOIN ${hourly_salary_monthly} USING (year_month, branch_id)
