-- uses: log, changes
WITH edits AS (
    SELECT dataset, id, op, msg_timestamp,
        epoch_us(msg_timestamp) - lag(epoch_us(msg_timestamp)) OVER (PARTITION BY dataset, id ORDER BY msg_timestamp) AS pause
    FROM changes WHERE op <> 'r'
)
SELECT dataset, id, min(msg_timestamp) AS first_at, max(msg_timestamp) AS last_at, count(*) AS changes,
    count(*) FILTER (op = 'd') AS deletes
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY dataset, id ORDER BY msg_timestamp) AS burst FROM edits)
GROUP BY dataset, id, burst HAVING count(*) >= 2
