SELECT * FROM ${all_snapshots} WHERE last_update <= DATE '2020-03-16'
