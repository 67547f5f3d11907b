-- uses: log, changes, user_changes
WITH states AS (
    SELECT age, id, new_row AS state
    FROM user_changes
    JOIN (VALUES ('old', TIMESTAMPTZ '2024-07-08 00:00:00+00'), ('new', TIMESTAMPTZ '2024-07-15 00:00:00+00')) t(age, instant)
        ON msg_timestamp < instant
    QUALIFY row_number() OVER (PARTITION BY age, id ORDER BY msg_partition DESC, msg_offset DESC) = 1 AND op <> 'd'
)
SELECT id, CASE WHEN o.age IS NULL THEN 'c' WHEN n.age IS NULL THEN 'd' ELSE 'u' END AS op,
    o.state.name AS old_name, o.state.email AS old_email, o.state.created_at AS old_created_at,
    n.state.name AS new_name, n.state.email AS new_email, n.state.created_at AS new_created_at
FROM (SELECT * FROM states WHERE age = 'old') o FULL JOIN (SELECT * FROM states WHERE age = 'new') n USING (id)
WHERE o.state IS DISTINCT FROM n.state
