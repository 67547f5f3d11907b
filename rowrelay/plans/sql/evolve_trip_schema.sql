-- uses: log, changes, trip_changes
SELECT new_row.*,
    CASE WHEN c.msg_timestamp >= TIMESTAMPTZ '2024-07-23 00:00:00+00'
              AND json_type(doc, '$.after.zone_fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(doc, '$.after.zone_fee')::DOUBLE END AS zone_fee
FROM last_trip_changes c JOIN documents USING (dataset, msg_partition, msg_offset)
WHERE op <> 'd'
