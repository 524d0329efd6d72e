WITH fact AS MATERIALIZED ${daily_fact} SELECT * FROM ${snapshots_of_fact}
