-- uses: log, changes
SELECT dataset, msg_partition, count(*) AS changes, count(*) FILTER (lateness > 0) AS late_changes,
    count(*) FILTER (lateness > 3600000) AS late_over_hour, max(lateness) AS max_lateness_ms
FROM (
    SELECT *, max(source_ms) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - source_ms AS lateness
    FROM changes WHERE source_ms IS NOT NULL
)
GROUP BY dataset, msg_partition
