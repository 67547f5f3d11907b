-- uses: log, changes
SELECT dataset, tx, min(id) AS start_id, max(id) + 1 AS end_id, min(msg_timestamp) AS deleted_at
FROM (
    SELECT *, id - dense_rank() OVER (PARTITION BY dataset, tx ORDER BY id) AS run FROM changes WHERE op = 'd' AND tx IS NOT NULL
)
GROUP BY dataset, tx, run HAVING count(DISTINCT id) >= 3
