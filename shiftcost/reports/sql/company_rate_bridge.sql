WITH usable AS (
    SELECT month_start, branch_id, sum(monthly_salary) AS pay, sum(work_hours) AS hours
    FROM ${monthly_roster}
    WHERE branch_id IS NOT NULL
    GROUP BY ALL
    HAVING pay IS NOT NULL AND hours > 0
), company AS (
    SELECT month_start, sum(pay) / sum(hours) AS rate FROM usable GROUP BY ALL
), in_both AS (
    SELECT new.month_start, sum(old.pay) / sum(old.hours) AS before,
           sum(new.pay / new.hours * old.hours) / sum(old.hours) AS at_old_mix,
           sum(new.pay) / sum(new.hours) AS after
    FROM usable AS new
    JOIN usable AS old
        ON old.branch_id = new.branch_id AND old.month_start + INTERVAL 1 MONTH = new.month_start
    GROUP BY ALL
)
SELECT strftime(new.month_start, '%Y-%m') AS year_month, new.rate, old.rate AS previous_rate,
       coalesce(at_old_mix - before, 0) AS rate_effect,
       coalesce(after - at_old_mix, 0) AS mix_effect,
       new.rate - old.rate - rate_effect - mix_effect AS entry_exit_effect
FROM company AS new
JOIN company AS old ON old.month_start + INTERVAL 1 MONTH = new.month_start
LEFT JOIN in_both ON in_both.month_start = new.month_start
