-- Every branch shift cut into the clock hours that it covers.
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM ${branch_shifts}
    WHERE measured_secs > 0
)
SELECT branch_id, employee_id, date, hour_start, date_diff(
    'second', greatest(start_ts, hour_start), least(end_ts, hour_start + INTERVAL 1 HOUR)
) AS secs
FROM hours
