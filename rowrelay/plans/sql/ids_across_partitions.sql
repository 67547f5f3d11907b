-- uses: log, changes
SELECT dataset, id, count(*) AS changes, count(DISTINCT msg_partition) AS partitions_used,
    min(msg_partition) AS low_partition, max(msg_partition) AS high_partition,
    last(msg_timestamp ORDER BY msg_partition, msg_offset) = max(msg_timestamp) AS order_agrees
FROM changes GROUP BY dataset, id HAVING partitions_used > 1
