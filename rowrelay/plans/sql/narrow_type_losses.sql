-- uses: log, changes
WITH written AS (
    SELECT dataset, field_name, coalesce(number, whole) AS value,
        whole NOT BETWEEN -2147483648 AND 2147483647 OR abs(number) > 3.4028234663852886e38 AS overflows,
        CASE WHEN overflows IS NOT TRUE THEN abs(number - try_cast(number AS FLOAT)::DOUBLE) END AS error
    FROM fields SEMI JOIN (FROM changes WHERE op <> 'd') USING (dataset, msg_partition, msg_offset)
    WHERE image = 'after' AND type_name IN ('LongType', 'DoubleType')
)
SELECT dataset, lower(field_name) AS column_name, count(*) AS written_values, count(*) FILTER (overflows) AS overflowing,
    count(*) FILTER (error > 0) AS rounded, coalesce(max(error), 0) AS max_error
FROM written WHERE value IS NOT NULL GROUP BY ALL
