-- uses: log, batches
SELECT dataset, msg_partition, reached AS committed_offset, max(msg_offset) + 1 AS end_offset,
    greatest(end_offset - reached, 0) AS offset_lag, count(*) FILTER (msg_offset >= reached) AS pending_messages,
    min(msg_timestamp) FILTER (msg_offset >= reached) AS oldest_pending_at
FROM (SELECT *, coalesce(committed_offset, 0) AS reached FROM log LEFT JOIN positions USING (topic, msg_partition))
WHERE dataset IS NOT NULL GROUP BY dataset, msg_partition, reached
