WITH RECURSIVE days AS (
    SELECT branch_id, date, count(*) AS sent
    FROM timesheets
    JOIN employees USING (employee_id)
    WHERE date IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY ALL
), weeks(branch_id, date, row_count, usual_rows, evidence, is_short, recent) AS (
    SELECT branch_id, min(date), 0::BIGINT, 0::DOUBLE, 0::DOUBLE, false, [arg_min(sent, date)]
    FROM days
    GROUP BY branch_id, dayofweek(date)
    UNION ALL
    SELECT weeks.branch_id, weeks.date + 7, coalesce(sent, 0) AS n, list_avg(recent) AS usual,
           usual - n + if(n > 0 AND usual > 0, n * ln(n / usual), 0) AS surprise,
           n < usual AND surprise > -ln(1e-4) AS short,
           CASE WHEN short THEN recent ELSE list_prepend(n, recent)[1:4] END
    FROM weeks
    LEFT JOIN days ON days.branch_id = weeks.branch_id AND days.date = weeks.date + 7
    WHERE weeks.date + 7 <= (SELECT max(date) FROM timesheets)
)
SELECT branch_id, date, row_count, usual_rows, evidence FROM weeks WHERE is_short
