WITH latest AS ${timesheets_upsert}
SELECT * FROM (WITH timesheets AS (SELECT * FROM latest) SELECT * FROM ${hourly_salary_monthly})
