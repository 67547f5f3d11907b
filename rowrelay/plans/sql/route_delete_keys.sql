-- uses: log, changes
SELECT dataset, msg_partition, msg_offset, id, msg_timestamp,
    bool_or(op <> 'd') OVER (PARTITION BY dataset, id ORDER BY msg_partition DESC, msg_offset DESC) AS overridden
FROM changes QUALIFY op = 'd'
