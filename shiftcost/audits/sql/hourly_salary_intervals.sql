WITH departures AS (
    SELECT *, (measured_secs - mean_secs_known) / 3600 AS departure
    FROM ${full_fact}
    JOIN ${daily_mean_duration} USING (date)
), fits AS (
    SELECT year_month, branch_id, count(work_hours) - count(departure) AS imputed_shifts,
           imputed_shifts * coalesce(avg(departure), 0) AS shortfall,
           if(imputed_shifts = 0, 0, round(1.959963984540054 * stddev_samp(departure)
               * sqrt(imputed_shifts + imputed_shifts ** 2 / count(departure)), 2)) AS margin
    FROM departures
    GROUP BY year_month, branch_id
), rates AS (
    SELECT *, list_transform(
        [work_hours + shortfall, work_hours + shortfall + margin, work_hours + shortfall - margin],
        lambda hours: if(hours >= 0.01, salary / hours, NULL)
    ) AS rate
    FROM ${hourly_salary_monthly}
    JOIN fits USING (year_month, branch_id)
)
SELECT year_month, branch_id, imputed_shifts, salary_per_hour,
       rate[1] AS adjusted_rate, rate[2] AS lowest_rate, rate[3] AS highest_rate
FROM rates
