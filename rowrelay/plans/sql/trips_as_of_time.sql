-- uses: log, changes, trip_changes
SELECT new_row.*, changed_at
FROM (SELECT *, coalesce(make_timestamptz(source_ms * 1000), msg_timestamp) AS changed_at FROM trip_changes)
WHERE changed_at <= TIMESTAMPTZ '2024-07-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_partition DESC, msg_offset DESC) = 1 AND op <> 'd'
