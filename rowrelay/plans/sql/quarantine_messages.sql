-- uses: log, changes
SELECT dataset, msg_partition, msg_offset, reason, octet_length(msg_value) AS value_bytes FROM decoded WHERE reason IS NOT NULL
