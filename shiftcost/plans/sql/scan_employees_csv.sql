WITH split AS (
    SELECT line_id, list_transform(string_split(line_text, ','), lambda field:
        nullif(if(field LIKE '"%"', field[2:-2], field), '')) AS fields
    FROM employee_lines
    WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT line_id, CASE
        WHEN len(fields) <> 5 OR array_to_string(fields, '') LIKE '%"%'
            THEN 'not 5 comma-separated fields'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}')
            THEN 'employee_id is not a number of 1 to 18 digits'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{1,18}')
            THEN 'branch_id is not a number of 1 to 18 digits'
        WHEN NOT regexp_full_match(fields[3], '[0-9]{1,18}')
            THEN 'salary is not a number of 1 to 18 digits'
    END AS reason, if(reason IS NULL, fields, NULL) AS kept,
    list_transform(kept, lambda text:
        CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
             THEN try_cast(text AS DATE) END) AS dates
    FROM split
)
SELECT line_id, reason IS NULL AS accepted, kept[1]::BIGINT AS employee_id,
       kept[2]::BIGINT AS branch_id, kept[3]::BIGINT AS salary,
       dates[4] AS join_date, dates[5] AS resign_date, reason
FROM judged
