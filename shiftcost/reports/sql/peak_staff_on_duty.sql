-- The count can only rise when a shift starts, so starts and midnights are the instants to look at.
WITH changes AS (
    SELECT branch_id, unnest([start_ts, end_ts, date_trunc('day', end_ts)]) AS instant,
           unnest([1, -1, 0]) AS change
    FROM ${branch_shifts}
    WHERE measured_secs > 0
), counts AS (
    SELECT *, sum(change) OVER (PARTITION BY branch_id ORDER BY instant) AS running FROM changes
)
SELECT branch_id, instant::DATE AS calendar_date, max(running)::BIGINT AS peak_shifts,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM counts
WHERE running > 0
GROUP BY ALL
