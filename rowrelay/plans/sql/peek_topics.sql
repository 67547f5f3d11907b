-- uses: log
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY msg_partition, msg_offset))::INTEGER AS message_no,
    msg_partition, msg_offset, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
FROM log QUALIFY message_no <= 50
