WITH parsed AS (
    SELECT request_id, list_transform([start_date, end_date], lambda text:
        CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND text >= '0001'
             THEN try_cast(text AS DATE) END) AS bounds,
        bounds[2] - bounds[1] + 1 AS days
    FROM run_requests
), numbered AS (
    SELECT *, unnest(if(days > 0, generate_series(1, days), [0]))::INTEGER AS run_no FROM parsed
)
SELECT request_id, run_no,
       CASE WHEN days IS NULL THEN 'bad_date' WHEN days < 1 THEN 'end_before_start' ELSE 'ok' END
           AS status,
       if(run_no > 0, bounds[1] + run_no - 1, NULL) AS run_date, run_date - 1 AS work_date,
       date_trunc('month', work_date)::DATE AS month_start, run_date - 30 AS l30d_start,
       strftime(work_date, '%Y-%m') AS year_month, strftime(run_date, '%Y%m%d') AS run_key
FROM numbered
