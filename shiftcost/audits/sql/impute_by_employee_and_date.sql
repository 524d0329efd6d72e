WITH RECURSIVE sweeps (sweep, employee_id, date, secs, date_level, own_offset) AS (
    SELECT 0, employee_id, date, measured_secs, NULL::DOUBLE, 0::DOUBLE
    FROM ${measured_timesheets}
    WHERE employee_id IS NOT NULL AND date IS NOT NULL
    UNION ALL
    SELECT sweep + 1, employee_id, date, secs, level,
           coalesce(avg(secs - level) OVER (PARTITION BY employee_id), 0)
    FROM (SELECT *, avg(secs - own_offset) OVER (PARTITION BY date) AS level FROM sweeps)
    WHERE sweep < 10
)
SELECT DISTINCT employee_id, date, date_level,
       if(date_level IS NULL, NULL, least(greatest(date_level + own_offset, 0), 86399))
           AS imputed_secs
FROM sweeps
WHERE sweep = 10 AND secs IS NULL
