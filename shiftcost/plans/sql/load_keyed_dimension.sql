-- One step per batch, carrying the list of ids that earlier batches have stored.
WITH RECURSIVE sound AS (
    SELECT batch_id, list(employee_id) AS ids, row_number() OVER (ORDER BY batch_id) AS turn
    FROM employee_batches
    GROUP BY batch_id
    HAVING count(DISTINCT employee_id) = count(*)
       AND NOT bool_or(employee_id IN (SELECT employee_id FROM employees))
), steps (turn, accepted, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT sound.turn, if(list_has_any(taken, ids), NULL, batch_id),
           if(list_has_any(taken, ids), taken, taken || ids)
    FROM steps
    JOIN sound ON sound.turn = steps.turn + 1
)
SELECT *, NULL::BIGINT AS batch_id FROM employees
UNION ALL BY NAME
SELECT * FROM employee_batches WHERE batch_id IN (SELECT accepted FROM steps)
