-- uses: log, changes, batches
WITH covered AS (
    SELECT stream_name, batch_id, m.msg_offset, m.msg_value IS NULL AS is_tombstone, op
    FROM log m LEFT JOIN changes USING (topic, msg_partition, msg_offset)
    JOIN spans s ON s.topic = m.topic AND s.msg_partition = m.msg_partition AND m.msg_offset >= start_offset AND m.msg_offset < end_offset
)
SELECT stream_name, batch_id, count(msg_offset) AS messages, count(*) FILTER (op <> 'd') AS upserts,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (is_tombstone) AS tombstones,
    count(*) FILTER (op IS NULL AND NOT is_tombstone) AS invalid_messages
FROM batches LEFT JOIN covered USING (stream_name, batch_id) WHERE records IS NOT NULL GROUP BY ALL
