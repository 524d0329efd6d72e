SELECT employee_id, coalesce(left_on <= DATE '2020-02-29', false) AS resigned
FROM ${employment}
WHERE coalesce(hired_on <= DATE '2019-12-31', true) AND coalesce(left_on >= DATE '2020-01-01', true)
