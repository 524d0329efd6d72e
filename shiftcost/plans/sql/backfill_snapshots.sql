WITH loaded AS (SELECT * FROM timesheets WHERE date >= DATE '2019-08-01' - 1)
SELECT *
FROM (WITH timesheets AS (SELECT * FROM loaded) SELECT * FROM ${all_snapshots})
WHERE last_update <= DATE '2020-01-01'
