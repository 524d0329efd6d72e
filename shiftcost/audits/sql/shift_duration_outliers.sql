WITH shifts AS ${distinct_shifts}, quartiles AS (
    SELECT employee_id, list(measured_secs ORDER BY measured_secs) AS lengths,
           lengths[(count(*) + 3) // 4] AS q1_secs, lengths[(3 * count(*) + 3) // 4] AS q3_secs
    FROM shifts
    GROUP BY employee_id
)
SELECT employee_id, start_ts, measured_secs AS duration_secs, q1_secs, q3_secs,
       if(measured_secs < q1_secs, 'short', 'long') AS side
FROM shifts
JOIN quartiles USING (employee_id)
WHERE greatest(q1_secs - measured_secs, measured_secs - q3_secs) > 3 * (q3_secs - q1_secs)
