WITH latest AS ${timesheets_upsert}, shifts AS (
    WITH timesheets AS (SELECT * FROM latest)
    SELECT employee_id, date, measured_secs,
           (date - DATE '1970-01-01') * 86400 + start_secs AS starts, starts + measured_secs AS ends
    FROM ${measured_timesheets}
    WHERE measured_secs IS NOT NULL
), stages AS (
    SELECT employee_id, date, measured_secs AS all_secs FROM ${measured_timesheets}
    UNION ALL BY NAME
    SELECT employee_id, date, measured_secs AS latest_secs,
           greatest(ends - greatest(starts, max(ends) OVER earlier), 0) AS net_secs
    FROM shifts
    WINDOW earlier AS (
        PARTITION BY employee_id, last_day(date) ORDER BY starts, ends
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT strftime(date, '%Y-%m') AS year_month, branch_id,
       coalesce(sum(all_secs), 0)::BIGINT AS recorded_secs,
       (coalesce(sum(all_secs), 0) - coalesce(sum(latest_secs), 0))::BIGINT AS superseded_secs,
       coalesce(sum(latest_secs - net_secs), 0)::BIGINT AS overlapping_secs,
       coalesce(sum(net_secs), 0)::BIGINT AS worked_secs
FROM stages
JOIN employees USING (employee_id)
WHERE date IS NOT NULL AND branch_id IS NOT NULL
GROUP BY ALL
