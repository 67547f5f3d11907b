-- uses: log, changes, batches, applied, batched
SELECT dataset, tx, count(*) AS changes, count(*) - count(applied_at) AS waiting, min(applied_at) AS torn_at,
    CASE WHEN waiting = 0 THEN max(applied_at) END AS whole_at,
    CASE WHEN count(DISTINCT coalesce(applied_at, 'infinity')) > 1 OR count(DISTINCT stream_name || '/' || batch_id) > 1 THEN 'torn'
        WHEN count(batch_id) < count(*) THEN 'unknown' END AS status
FROM changes LEFT JOIN applied USING (topic, msg_partition, msg_offset) LEFT JOIN batched USING (topic, msg_partition, msg_offset)
WHERE tx IS NOT NULL
GROUP BY dataset, tx
HAVING count(*) > 1 AND torn_at IS NOT NULL AND status IS NOT NULL
