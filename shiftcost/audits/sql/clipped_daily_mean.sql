WITH RECURSIVE stages (date, stage, lengths, shrank) AS (
    SELECT date, 0, list(measured_secs::HUGEINT), true
    FROM ${measured_timesheets}
    WHERE date IS NOT NULL AND measured_secs IS NOT NULL
    GROUP BY date
    UNION ALL
    SELECT date, stage + 1, list_filter(lengths, lambda secs:
        (n * secs - total) * (n * secs - total) <= 9 * (n * squares - total * total)) AS kept,
        len(kept) < n
    FROM (
        SELECT *, len(lengths) AS n, list_sum(lengths) AS total,
               list_sum(list_transform(lengths, lambda secs: secs * secs)) AS squares
        FROM stages
        WHERE shrank
    )
)
SELECT date, max(len(lengths)) AS shifts, min(len(lengths)) AS kept_shifts,
       max(stage) - 1 AS rounds,
       arg_min(list_avg(lengths), stage) AS raw_mean_secs,
       arg_max(list_avg(lengths), stage) AS clipped_mean_secs
FROM stages
GROUP BY date
