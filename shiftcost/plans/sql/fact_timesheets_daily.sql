SELECT * REPLACE (work_hours::DOUBLE AS work_hours)
FROM ${daily_fact}
WHERE date = DATE '2020-02-11' - 1
