-- uses: log, changes, trip_changes
SELECT msg_partition, msg_offset, op, new_row.* FROM trip_changes WHERE op <> 'd'
