-- Every day from the first change's month to the last entry is paid twice: as due, and as known.
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM employee_changes WHERE effective_date IS NOT NULL)
    LEFT JOIN (SELECT change_id, min(entered_at) AS entered_at FROM change_entries GROUP BY ALL)
        USING (change_id)
), log AS (
    SELECT row_number() OVER (ORDER BY employee_id, change_id) AS record_no, *
    FROM (SELECT * FROM changes UNION ALL BY NAME SELECT *, false AS is_removal FROM employees)
), bounds AS (
    WITH employees AS (SELECT * REPLACE (record_no AS employee_id) FROM log)
    SELECT employee_id AS record_no, hired_on, left_on FROM ${employment}
), days AS (
    SELECT employee_id, unnest(generate_series(
        date_trunc('month', min(effective_date)), last_day(max(entered_at)), INTERVAL 1 DAY
    ))::DATE AS day
    FROM changes
    GROUP BY employee_id
), earnings AS (
    SELECT employee_id, last_day(day) AS month_end, is_due,
           if(is_removal OR day < hired_on OR day > left_on, 0, salary) AS pay
    FROM (SELECT *, unnest([true, false]) AS is_due FROM days)
    JOIN log USING (employee_id)
    JOIN bounds USING (record_no)
    WHERE coalesce(effective_date <= day, true)
      AND (is_due OR coalesce(entered_at < last_day(day) + 1, true))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id, day, is_due ORDER BY effective_date DESC NULLS LAST, change_id DESC
    )
), months AS (
    SELECT employee_id, month_end, coalesce(sum(pay) FILTER (NOT is_due), 0) AS paid,
           coalesce(sum(pay) FILTER (is_due), 0) AS due
    FROM earnings
    GROUP BY ALL
)
SELECT employee_id, strftime(month_end, '%Y-%m') AS year_month, paid / day(month_end) AS paid_salary,
       due / day(month_end) AS due_salary, (due - paid) / day(month_end) AS retro_pay
FROM months
WHERE paid <> due
