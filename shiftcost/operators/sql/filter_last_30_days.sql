SELECT * REPLACE (work_hours::DOUBLE AS work_hours)
FROM ${daily_fact}
WHERE date BETWEEN DATE '2020-02-11' - 30 AND DATE '2020-02-10'
