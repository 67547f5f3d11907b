-- uses: log, changes, batches, applied
SELECT * EXCLUDE (ranked), ranked[(applied + 1) // 2] AS p50_ms, ranked[(applied * 19 + 19) // 20] AS p95_ms, ranked[applied] AS max_ms
FROM (
    SELECT dataset, epoch_ms(source_ms)::DATE AS change_date, count(applied_at) AS applied, count(*) - count(applied_at) AS waiting,
        list_sort(list(epoch_us(applied_at) // 1000 - source_ms) FILTER (applied_at IS NOT NULL)) AS ranked
    FROM changes LEFT JOIN applied USING (topic, msg_partition, msg_offset) WHERE source_ms IS NOT NULL GROUP BY 1, 2
)
