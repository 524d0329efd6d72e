WITH observed AS (
    SELECT date_trunc('month', min(date)) AS first_month, max(date) AS last_date FROM timesheets
), members AS (
    SELECT employee_id, date_trunc('month', hired_on) AS cohort, unnest(generate_series(
        0, date_diff('month', hired_on, (SELECT last_date FROM observed))
    ))::INTEGER AS months_since
    FROM ${employment}
    WHERE hired_on >= (SELECT first_month FROM observed)
), worked AS (
    SELECT DISTINCT employee_id, date_trunc('month', date) AS month FROM timesheets
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, count(*) AS cohort_size,
       count(month) AS active, active / cohort_size AS retention
FROM members
LEFT JOIN worked
  ON worked.employee_id = members.employee_id AND month = cohort + to_months(months_since)
GROUP BY cohort, months_since
