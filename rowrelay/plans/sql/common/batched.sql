batched AS (
    SELECT m.topic, m.msg_partition, m.msg_offset, s.stream_name, s.batch_id
    FROM log m JOIN (FROM spans SEMI JOIN (FROM batches WHERE records IS NOT NULL) USING (stream_name, batch_id)) s
        ON s.topic = m.topic AND s.msg_partition = m.msg_partition AND s.end_offset > greatest(m.msg_offset, s.start_offset)
    QUALIFY s.start_offset <= m.msg_offset AND row_number() OVER (
        PARTITION BY m.topic, m.msg_partition, m.msg_offset ORDER BY s.end_offset, s.stream_name, s.batch_id
    ) = 1
)
