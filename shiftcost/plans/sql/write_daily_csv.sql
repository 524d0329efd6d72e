SELECT strftime(date + 1, '%Y%m%d') AS run_key,
       * REPLACE (
           nullif(checkin, '') AS checkin,
           nullif(checkout, '') AS checkout,
           work_hours::DOUBLE AS work_hours
       )
FROM ${daily_fact}
WHERE date + 1 BETWEEN DATE '2019-08-01' AND DATE '2020-01-01'
