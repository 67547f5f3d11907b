-- uses: log, changes, trip_changes
SELECT new_row.* FROM last_trip_changes WHERE op <> 'd'
