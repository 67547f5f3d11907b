-- uses: log, changes
WITH members AS (
    SELECT dataset, msg_partition, msg_offset, unnest(json_keys(doc, '$.after')) AS field_name FROM documents
), findings AS (
    SELECT *, 'undeclared' AS drift FROM members ANTI JOIN dataset_columns USING (dataset, field_name)
    UNION ALL
    SELECT dataset, msg_partition, msg_offset, field_name, if(kind IS NULL, 'absent', 'misfit')
    FROM fields WHERE image = 'after' AND (kind IS NULL OR NOT fits)
)
SELECT dataset, field_name, drift, count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM findings JOIN documents USING (dataset, msg_partition, msg_offset) GROUP BY ALL
