-- uses: log
SELECT topic, msg_partition, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT msg_key) AS distinct_keys, max(key_messages) AS top_key_messages, count(*) / max(topic_messages) AS topic_share
FROM (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS key_messages,
        count(*) OVER (PARTITION BY topic) AS topic_messages
    FROM log
)
GROUP BY topic, msg_partition
