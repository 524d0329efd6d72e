-- Every midnight that a block crosses is made an instant too, so that no step spans two days.
WITH latest AS ${timesheets_upsert},
blocks AS (
    WITH timesheets AS (SELECT * FROM latest)
    SELECT * FROM ${overlap_free_hours} JOIN employees USING (employee_id) WHERE branch_id IS NOT NULL
), changes AS (
    SELECT branch_id, unnest([block_start, block_end]) AS instant, unnest([1, -1]) AS change FROM blocks
    UNION ALL
    SELECT branch_id, unnest(range(block_start::DATE + 1, block_end, INTERVAL 1 DAY)), 0 FROM blocks
), steps AS (
    SELECT branch_id, instant, lead(instant) OVER in_order AS until,
           sum(sum(change)) OVER in_order AS running
    FROM changes
    GROUP BY branch_id, instant
    WINDOW in_order AS (PARTITION BY branch_id ORDER BY instant)
)
SELECT branch_id, instant::DATE AS calendar_date,
       min(instant) AS opened_at, max(until) AS closed_at,
       sum(date_diff('second', instant, until))::BIGINT AS staffed_secs,
       sum(if(running = 1, date_diff('second', instant, until), 0))::BIGINT AS lone_secs,
       date_diff('second', opened_at, closed_at) - staffed_secs AS gap_secs
FROM steps
WHERE running > 0
GROUP BY branch_id, calendar_date
