SELECT branch_id, hour_start::DATE AS calendar_date, sum(secs)::BIGINT AS worked_secs,
       sum(if(hour_start::DATE > date, secs, 0))::BIGINT AS carried_secs,
       sum(if(hour(hour_start) BETWEEN 6 AND 21, 0, secs))::BIGINT AS night_secs
FROM ${shift_hours}
GROUP BY ALL
