-- uses: trip_statuses, user_differences
WITH sizes(dataset, source_rows, target_rows) AS (
    VALUES ('users', (SELECT count(*) FROM source_users), (SELECT count(*) FROM target_users)),
        ('trips', (SELECT count(*) FROM source_trips), (SELECT count(*) FROM target_trips))
), statuses AS (
    SELECT 'users' AS dataset, status FROM user_differences UNION ALL SELECT 'trips', status FROM trip_statuses
)
SELECT dataset, source_rows, target_rows, count(*) FILTER (status = 'missing') AS missing_rows,
    count(*) FILTER (status = 'extra') AS extra_rows, count(*) FILTER (status = 'different') AS different_rows,
    source_rows - missing_rows - different_rows AS equal_rows
FROM sizes LEFT JOIN statuses USING (dataset) GROUP BY dataset, source_rows, target_rows
