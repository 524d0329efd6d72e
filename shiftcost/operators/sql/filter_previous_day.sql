SELECT * EXCLUDE (received_at) FROM timesheets WHERE date = DATE '2020-02-11' - 1
