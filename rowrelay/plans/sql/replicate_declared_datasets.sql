-- uses: log, changes
WITH live AS (
    SELECT dataset, msg_partition, msg_offset, op FROM changes
    QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY msg_partition DESC, msg_offset DESC) = 1 AND op <> 'd'
), cells AS (
    SELECT * FROM fields JOIN live USING (dataset, msg_partition, msg_offset) WHERE image = 'after'
)
SELECT dataset, field_name, count(msg_offset) AS live_rows, count(text) AS filled_rows,
    count(DISTINCT whole) + count(DISTINCT number) + count(DISTINCT instant)
        + count(DISTINCT text) FILTER (c.type_name = 'StringType') AS distinct_values
FROM dataset_columns c LEFT JOIN cells USING (dataset, field_name)
GROUP BY dataset, field_name
