SELECT * FROM ${all_snapshots} WHERE last_update BETWEEN DATE '2020-02-29' AND DATE '2020-03-02'
