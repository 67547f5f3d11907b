-- uses: log, changes, trip_changes, batches
WITH pending AS (
    SELECT * FROM trip_changes LEFT JOIN positions USING (topic, msg_partition)
    WHERE msg_offset >= coalesce(committed_offset, 0)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT new_row.*, true AS replayed FROM pending WHERE op <> 'd'
UNION ALL BY NAME
SELECT *, false AS replayed FROM target_trips WHERE id NOT IN (SELECT id FROM pending)
