WITH parsed AS (
    SELECT employee_id, list_transform([join_date, resign_date], lambda text:
        CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
             THEN try_cast(text AS DATE) END) AS dates
    FROM employees
)
SELECT employee_id, dates[1] AS join_date, dates[2] AS resign_date FROM parsed
