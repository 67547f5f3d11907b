-- uses: trip_statuses
SELECT id, CASE status WHEN 'missing' THEN 'insert' WHEN 'extra' THEN 'delete' ELSE 'update' END AS action,
    if(status = 'different', unequal, NULL) AS wrong_columns
FROM trip_statuses WHERE status <> 'equal'
