-- uses: log
SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS gap_start, msg_offset AS gap_end,
    gap_end - gap_start AS missing_offsets, lag(msg_timestamp) OVER in_order AS previous_at, msg_timestamp AS next_at
FROM log WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
