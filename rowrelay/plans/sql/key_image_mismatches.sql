-- uses: log, changes
SELECT dataset, msg_partition, msg_offset, id, key_id,
    CASE WHEN msg_key IS NULL THEN 'no_key' WHEN key_id IS NULL THEN 'unreadable_key' ELSE 'other_id' END AS problem
FROM (
    SELECT *, try(json_extract(decode(msg_key), '$.id')) AS member,
        CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT') THEN try_cast(member AS BIGINT) END AS key_id
    FROM changes
)
WHERE key_id IS DISTINCT FROM id
