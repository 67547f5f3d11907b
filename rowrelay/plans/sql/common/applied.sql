applied AS (
    SELECT m.topic, m.msg_partition, m.msg_offset, min(e.committed_at) AS applied_at
    FROM log m JOIN ends e ON e.topic = m.topic AND e.msg_partition = m.msg_partition AND e.end_offset > m.msg_offset
    GROUP BY ALL
)
