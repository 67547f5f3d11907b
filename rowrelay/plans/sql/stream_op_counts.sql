-- uses: log, changes
SELECT dataset, to_timestamp(floor(epoch(msg_timestamp) / 3600) * 3600) AS hour_start,
    count(*) FILTER (reason IS NULL AND op = 'r') AS snapshot_reads, count(*) FILTER (reason IS NULL AND op = 'c') AS inserts,
    count(*) FILTER (reason IS NULL AND op = 'u') AS updates, count(*) FILTER (reason IS NULL AND op = 'd') AS deletes,
    count(*) FILTER (reason = 'null_value') AS tombstones, count(*) FILTER (reason <> 'null_value') AS invalid_messages
FROM decoded GROUP BY ALL
