-- uses: log, changes, user_changes
WITH last_writes AS (
    SELECT id, new_row FROM user_changes WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT id, w.new_row.name, w.new_row.email, w.new_row.created_at, op = 'd' AS is_deleted,
    if(op = 'd', msg_timestamp, NULL) AS deleted_at
FROM last_user_changes LEFT JOIN last_writes w USING (id)
WHERE op <> 'd' OR msg_timestamp >= (SELECT max(msg_timestamp) FROM user_changes) - INTERVAL 168 HOURS
