WITH marked AS (
    SELECT *, coalesce(start_ts > max(end_ts) OVER (
        PARTITION BY employee_id ORDER BY start_ts, end_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens_block
    FROM ${distinct_shifts}
    WHERE measured_secs > 0
), numbered AS (
    SELECT *,
           count_if(opens_block) OVER (PARTITION BY employee_id ORDER BY start_ts, end_ts) AS block
    FROM marked
)
SELECT employee_id, min(start_ts) AS block_start, max(end_ts) AS block_end, count(*) AS shifts,
       sum(measured_secs)::BIGINT AS gross_secs,
       date_diff('second', block_start, block_end) AS net_secs
FROM numbered
GROUP BY employee_id, block
