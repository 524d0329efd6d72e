SELECT employee_id, date, lag(date) OVER in_order AS previous_date,
       date_diff('second', lag(max(end_ts)) OVER in_order, min(start_ts)) AS rest_secs
FROM ${distinct_shifts}
WHERE measured_secs > 0
GROUP BY employee_id, date
WINDOW in_order AS (PARTITION BY employee_id ORDER BY date)
QUALIFY rest_secs < 11 * 3600
