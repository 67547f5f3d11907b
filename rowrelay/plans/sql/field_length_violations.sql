-- uses: log, changes
SELECT dataset, msg_partition, msg_offset, field_name, id, length(text)::INTEGER AS actual_length, max_length
FROM changes JOIN fields USING (dataset, msg_partition, msg_offset)
WHERE op <> 'd' AND image = 'after' AND length(text) > max_length
