WITH split AS (
    SELECT line_id, list_transform(string_split(line_text, ','), lambda field:
        nullif(if(field LIKE '"%"', field[2:-2], field), '')) AS fields
    FROM timesheet_lines
    WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT line_id, CASE
        WHEN len(fields) <> 5 OR array_to_string(fields, '') LIKE '%"%'
            THEN 'not 5 comma-separated fields'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}')
            THEN 'timesheet_id is not a number of 1 to 18 digits'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{1,18}')
            THEN 'employee_id is not a number of 1 to 18 digits'
        WHEN NOT regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR fields[3] < '0001'
            OR (fields[3] IS NOT NULL AND try_cast(fields[3] AS DATE) IS NULL)
            THEN 'date is not a real yyyy-MM-dd date'
        WHEN NOT regexp_full_match(fields[4], '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
            THEN 'checkin is not a 24-hour H:M:S time'
        WHEN NOT regexp_full_match(fields[5], '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')
            THEN 'checkout is not a 24-hour H:M:S time'
    END AS reason, if(reason IS NULL, fields, NULL) AS kept
    FROM split
)
SELECT line_id, reason IS NULL AS accepted, kept[1]::BIGINT AS timesheet_id,
       kept[2]::BIGINT AS employee_id, kept[3]::DATE AS date,
       kept[4] AS checkin, kept[5] AS checkout, reason
FROM judged
