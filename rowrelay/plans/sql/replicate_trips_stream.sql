-- uses: log, changes, trip_changes
SELECT new_row.*, msg_partition, msg_offset FROM last_trip_changes WHERE op <> 'd'
