-- uses: log, changes, trip_changes
SELECT new_row.*, 'feed' AS origin FROM last_trip_changes WHERE op <> 'd'
UNION ALL BY NAME
SELECT *, 'snapshot' AS origin FROM source_trips WHERE id NOT IN (SELECT id FROM trip_changes)
