WITH cells AS (
    SELECT 'users' AS dataset, 'source' AS side, * FROM (SELECT COLUMNS(*)::VARCHAR FROM source_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'users', 'target', * FROM (SELECT COLUMNS(*)::VARCHAR FROM target_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trips', 'source', * FROM (SELECT COLUMNS(*)::VARCHAR FROM source_trips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trips', 'target', * FROM (SELECT COLUMNS(*)::VARCHAR FROM target_trips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
measured AS (
    SELECT dataset, side, column_name, cell, cells.side IS NOT NULL AS is_row,
        CASE type_name WHEN 'StringType' THEN length(cell)
                       WHEN 'TimestampType' THEN epoch_us(try_cast(cell AS TIMESTAMPTZ)) / 1e6
                       ELSE try_cast(cell AS DOUBLE) END::DOUBLE AS measure
    FROM (SELECT dataset, unnest(['source', 'target']) AS side, lower(field_name) AS column_name, type_name FROM dataset_columns)
    LEFT JOIN cells USING (dataset, side, column_name)
)
SELECT dataset, side, column_name, count(*) FILTER (is_row) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(measure) AS min_value, max(measure) AS max_value
FROM measured GROUP BY dataset, side, column_name
