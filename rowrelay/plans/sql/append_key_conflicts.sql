-- uses: log, changes
SELECT *, inserts + updates + in_target::INTEGER AS copies
FROM (
    SELECT dataset, id, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
        if(dataset = 'users', id IN (SELECT id FROM target_users), id IN (SELECT id FROM target_trips)) AS in_target
    FROM changes GROUP BY dataset, id
)
WHERE copies > 1
