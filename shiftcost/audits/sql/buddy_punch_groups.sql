WITH RECURSIVE shifts AS (
    SELECT * FROM ${branch_shifts} WHERE measured_secs > 0
), links AS (
    SELECT one.employee_id, other.employee_id AS partner, branch_id
    FROM shifts AS one
    JOIN shifts AS other USING (branch_id, date, start_secs, measured_secs)
    WHERE one.employee_id <> other.employee_id
    GROUP BY ALL
    HAVING count(DISTINCT date) >= 5
), reach (employee_id, reached) AS (
    SELECT employee_id, employee_id FROM links
    UNION
    SELECT reach.employee_id, partner FROM reach JOIN links ON links.employee_id = reached
), members AS (
    SELECT employee_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
    FROM reach
    GROUP BY employee_id
)
SELECT employee_id, branch_id, group_id, group_size, count(*) AS partners
FROM links
JOIN members USING (employee_id)
GROUP BY ALL
