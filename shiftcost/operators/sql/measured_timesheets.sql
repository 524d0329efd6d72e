-- Timesheet rows with each valid punch as seconds since midnight, and the length between the two.
WITH parsed AS (
    SELECT *, list_transform([checkin, checkout], lambda punch:
        CASE WHEN regexp_full_match(punch, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]') THEN
            split_part(punch, ':', 1)::BIGINT * 3600
            + split_part(punch, ':', 2)::BIGINT * 60
            + split_part(punch, ':', 3)::BIGINT
        END) AS secs
    FROM timesheets
)
SELECT * EXCLUDE (secs), secs[1] AS start_secs, secs[2] AS checkout_secs,
       (secs[2] - secs[1] + 86400) % 86400 AS measured_secs
FROM parsed
