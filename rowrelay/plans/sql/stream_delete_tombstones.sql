-- uses: log, changes
SELECT d.dataset, d.msg_partition, d.msg_offset, d.id, min(t.msg_offset) AS tombstone_offset
FROM changes d LEFT JOIN (SELECT * FROM log WHERE msg_value IS NULL) t
    ON t.topic = d.topic AND t.msg_partition = d.msg_partition AND t.msg_key = d.msg_key AND t.msg_offset > d.msg_offset
        AND abs(epoch_us(t.msg_timestamp) - epoch_us(d.msg_timestamp)) <= 600000000
WHERE d.op = 'd' GROUP BY ALL
