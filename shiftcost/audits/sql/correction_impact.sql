WITH versions AS (
    SELECT list(version ORDER BY received_at, employee_id NULLS FIRST, date NULLS FIRST,
                checkin NULLS FIRST, checkout NULLS FIRST) AS sent
    FROM ${measured_timesheets} AS version
    GROUP BY timesheet_id
), records AS (
    SELECT sent[1] AS old, sent[-1] AS new FROM versions
), compared AS (
    SELECT *, new.measured_secs - old.measured_secs AS gain,
           old.employee_id IS DISTINCT FROM new.employee_id
               OR old.date IS DISTINCT FROM new.date AS moved,
           old.checkin IS DISTINCT FROM new.checkin
               OR old.checkout IS DISTINCT FROM new.checkout AS repunched
    FROM records
)
SELECT strftime(new.date, '%Y-%m') AS year_month, branch_id, count(*) AS records,
       count(*) FILTER (moved OR repunched) AS corrected_records,
       count(*) FILTER (moved) AS moved_records,
       count(new.measured_secs) FILTER (old.measured_secs IS NULL) AS completed_records,
       coalesce(sum(gain) FILTER (gain > 0), 0)::BIGINT AS added_secs,
       coalesce(-sum(gain) FILTER (gain < 0), 0)::BIGINT AS removed_secs
FROM compared
JOIN employees ON employees.employee_id = new.employee_id
WHERE new.date IS NOT NULL AND branch_id IS NOT NULL
GROUP BY ALL
