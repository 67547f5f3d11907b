-- uses: log, changes, batches, applied, batched
SELECT dataset, id, stream_name, batch_id, max(applied_at) OVER same_batch AS applied_at, msg_partition, msg_offset
FROM changes JOIN applied USING (topic, msg_partition, msg_offset) JOIN batched USING (topic, msg_partition, msg_offset)
WINDOW same_batch AS (PARTITION BY dataset, id, stream_name, batch_id)
QUALIFY op <> 'd' AND bool_or(op = 'd') OVER same_batch
    AND row_number() OVER (same_batch ORDER BY msg_partition DESC, msg_offset DESC) = 1
