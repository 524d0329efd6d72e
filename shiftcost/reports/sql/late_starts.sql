WITH days AS (
    SELECT employee_id, date, min(start_secs) AS first_in
    FROM ${measured_timesheets}
    WHERE employee_id IS NOT NULL AND date IS NOT NULL AND start_secs IS NOT NULL
    GROUP BY ALL
), anchors AS (
    SELECT employee_id, first(hour ORDER BY starts DESC, hour) * 3600 AS anchor
    FROM (SELECT employee_id, first_in // 3600 AS hour, count(*) AS starts FROM days GROUP BY ALL)
    GROUP BY employee_id
), placed AS (
    SELECT *, (first_in - anchor + 86400 + 43200) % 86400 - 43200 AS from_anchor
    FROM days
    JOIN anchors USING (employee_id)
), delays AS (
    SELECT *, from_anchor - median(from_anchor) OVER (PARTITION BY employee_id) AS delay
    FROM placed
)
SELECT strftime(date, '%Y-%m') AS year_month, employee_id,
       (first_in - delay + 86400) % 86400 AS usual_start_secs, count(*) AS days,
       count(*) FILTER (abs(delay) > 10800) AS other_shift_days,
       count(*) FILTER (delay > 900 AND delay <= 10800) AS late_days,
       coalesce(sum(delay) FILTER (delay > 900 AND delay <= 10800), 0) AS late_secs
FROM delays
GROUP BY ALL
