-- The second round reloads the work dates from 2020-02-29 on, and leaves earlier ones as they were.
WITH early AS (SELECT * FROM timesheets WHERE received_at < TIMESTAMP '2020-03-01'),
everything AS (SELECT * FROM timesheets)
SELECT 1 AS round_no, * FROM (
    WITH timesheets AS (SELECT * FROM early), last_run AS (SELECT DATE '2020-03-01' AS day),
    loaded AS (SELECT * FROM early WHERE date BETWEEN DATE '2019-07-01' AND DATE '2020-02-29')
    SELECT * FROM ${published_totals}
)
UNION ALL
SELECT 2, * FROM (
    WITH timesheets AS (SELECT * FROM everything), last_run AS (SELECT DATE '2020-03-16' AS day),
    loaded AS (
        SELECT * FROM early WHERE date BETWEEN DATE '2019-07-01' AND DATE '2020-02-28'
        UNION ALL
        SELECT * FROM everything WHERE date BETWEEN DATE '2020-02-29' AND DATE '2020-03-15'
    )
    SELECT * FROM ${published_totals}
)
