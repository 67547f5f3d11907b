-- uses: log, changes, user_changes
WITH steps AS (
    SELECT id, msg_partition, msg_offset, msg_timestamp, op, if(op = 'd', NULL, new_row) AS state FROM user_changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY msg_partition, msg_offset)
)
SELECT id, count(state) OVER in_order AS version_no, state.name, state.email, state.created_at,
    msg_timestamp AS valid_from, lead(msg_timestamp) OVER in_order AS valid_to,
    lead(if(op = 'd', 'delete', 'update')) OVER in_order AS ended_by
FROM steps WINDOW in_order AS (PARTITION BY id ORDER BY msg_partition, msg_offset)
QUALIFY op <> 'd'
