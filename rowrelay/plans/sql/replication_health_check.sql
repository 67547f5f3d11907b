-- uses: log, changes, batches
WITH sizes(dataset, source_rows, target_rows) AS (
    VALUES ('users', (SELECT count(*) FROM source_users), (SELECT count(*) FROM target_users)),
        ('trips', (SELECT count(*) FROM source_trips), (SELECT count(*) FROM target_trips))
)
SELECT dataset, source_rows, target_rows, count(msg_offset) AS messages,
    count(*) FILTER (reason = 'null_value') AS tombstones, count(*) FILTER (reason <> 'null_value') AS invalid_messages,
    count(*) FILTER (msg_offset >= coalesce(committed_offset, 0)) AS pending_messages, max(msg_timestamp) AS last_message_at,
    messages > 0 AND invalid_messages = 0 AND pending_messages = 0 AND source_rows = target_rows AS healthy
FROM sizes LEFT JOIN decoded USING (dataset) LEFT JOIN positions USING (topic, msg_partition)
GROUP BY dataset, source_rows, target_rows
