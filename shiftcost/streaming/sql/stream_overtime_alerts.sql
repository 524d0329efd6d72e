WITH shifts AS (
    SELECT employee_id, date_trunc('week', date)::DATE AS week_start, measured_secs,
           min(received_at) AS arrived_at
    FROM ${measured_timesheets}
    WHERE employee_id IS NOT NULL AND date IS NOT NULL AND measured_secs IS NOT NULL
    GROUP BY employee_id, date, start_secs, measured_secs
), running AS (
    SELECT *, sum(measured_secs) OVER (PARTITION BY employee_id, week_start ORDER BY arrived_at)
        AS secs
    FROM shifts
)
SELECT employee_id, week_start, min(arrived_at) AS alert_at,
       min(secs)::BIGINT AS secs_at_alert, max(secs)::BIGINT AS total_secs
FROM running
WHERE secs > 40 * 3600
GROUP BY ALL
