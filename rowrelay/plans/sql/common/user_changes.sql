user_images AS MATERIALIZED (
    SELECT dataset, msg_partition, msg_offset, image, struct_pack(
        id := max(CASE WHEN field_name = 'id' THEN whole END),
        name := max(CASE WHEN field_name = 'name' THEN text END),
        email := max(CASE WHEN field_name = 'email' THEN text END),
        created_at := max(CASE WHEN field_name = 'created_at' THEN instant END)
    ) AS typed
    FROM fields WHERE dataset = 'users' GROUP BY dataset, msg_partition, msg_offset, image
),
user_messages AS (
    SELECT d.* EXCLUDE (doc), b.typed AS old_row, a.typed AS new_row
    FROM decoded d
    LEFT JOIN (SELECT * FROM user_images WHERE image = 'before') b USING (dataset, msg_partition, msg_offset)
    LEFT JOIN (SELECT * FROM user_images WHERE image = 'after') a USING (dataset, msg_partition, msg_offset)
    WHERE dataset = 'users'
),
user_changes AS (SELECT * FROM user_messages WHERE reason IS NULL),
last_user_changes AS (
    SELECT * FROM user_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
