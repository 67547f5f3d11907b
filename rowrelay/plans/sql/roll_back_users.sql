-- uses: log, changes, user_changes, batches
WITH undone AS (
    SELECT * FROM user_changes JOIN positions USING (topic, msg_partition)
    WHERE msg_offset < committed_offset AND msg_timestamp >= TIMESTAMPTZ '2024-07-15 00:00:00+00'
        AND (op IN ('c', 'd') OR op = 'u' AND old_row IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_partition, msg_offset) = 1
)
SELECT id, old_row.name, old_row.email, old_row.created_at, true AS restored FROM undone WHERE op <> 'c'
UNION ALL BY NAME
SELECT *, false AS restored FROM target_users WHERE id NOT IN (SELECT id FROM undone)
