-- uses: log
SELECT topic, msg_partition, msg_offset, msg_timestamp, octet_length(msg_value) AS value_bytes,
    if(msg_key IS NULL, 0, count(*) OVER same_key - 1) AS superseded
FROM log
WINDOW same_key AS (PARTITION BY topic, msg_partition, msg_key)
QUALIFY (msg_key IS NULL OR msg_offset = max(msg_offset) OVER same_key)
    AND (msg_value IS NOT NULL OR msg_timestamp >= max(msg_timestamp) OVER () - INTERVAL 24 HOURS)
