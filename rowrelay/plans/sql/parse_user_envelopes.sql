-- uses: log, changes, user_changes
SELECT msg_partition, msg_offset, op, make_timestamptz(capture_ms * 1000) AS captured_at,
    old_row.id AS before_id, old_row.name AS before_name, old_row.email AS before_email, old_row.created_at AS before_created_at,
    new_row.id AS after_id, new_row.name AS after_name, new_row.email AS after_email, new_row.created_at AS after_created_at
FROM user_messages
