-- uses: log, changes
WITH updates AS (
    SELECT dataset, msg_partition, msg_offset, id, if(lag(op) OVER in_order = 'd', 'after_delete', 'mismatch') AS problem,
        lag(msg_partition) OVER in_order AS previous_partition, lag(msg_offset) OVER in_order AS previous_offset
    FROM changes WINDOW in_order AS (PARTITION BY dataset, id ORDER BY msg_partition, msg_offset)
    QUALIFY op = 'u' AND previous_offset IS NOT NULL
), cells AS (
    SELECT *, (whole, number, instant, if(type_name = 'StringType', text, NULL)) AS typed FROM fields
)
SELECT DISTINCT u.*
FROM updates u
JOIN (SELECT * FROM cells WHERE image = 'before') b USING (dataset, msg_partition, msg_offset)
LEFT JOIN (SELECT * FROM cells WHERE image = 'after') a
    ON a.dataset = u.dataset AND a.msg_partition = previous_partition AND a.msg_offset = previous_offset AND a.field_name = b.field_name
WHERE problem = 'after_delete' OR a.typed IS DISTINCT FROM b.typed
