-- uses: log, changes, trip_changes
SELECT c.id,
    CASE WHEN op = 'd' THEN if(t.id IS NULL, 'ignored', 'deleted') WHEN t.id IS NULL THEN 'inserted'
         WHEN t IS NOT DISTINCT FROM new_row THEN 'unchanged' ELSE 'updated' END AS action,
    (SELECT count(*) FROM trip_changes every WHERE every.id = c.id) AS changes,
    t.total_amount AS old_total, if(op = 'd', NULL, new_row.total_amount) AS new_total
FROM last_trip_changes c LEFT JOIN target_trips t ON t.id = c.id
