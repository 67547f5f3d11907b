-- uses: log, changes, trip_changes
SELECT * FROM (SELECT * FROM target_trips UNION ALL BY NAME SELECT new_row.* FROM trip_changes WHERE op IN ('c', 'u'))
WHERE id NOT IN (SELECT id FROM trip_changes WHERE op = 'd')
