-- uses: log, batches, applied
WITH events AS (
    SELECT dataset, floor(epoch(unnest([msg_timestamp, applied_at])) / 3600)::BIGINT AS hour_no, unnest([1, -1]) AS step
    FROM log LEFT JOIN applied USING (topic, msg_partition, msg_offset) WHERE dataset IS NOT NULL
), hours AS (
    SELECT dataset, unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no FROM events GROUP BY dataset
)
SELECT dataset, make_timestamptz(hour_no * 3600000000) AS hour_start,
    count(*) FILTER (step = 1) AS produced, count(*) FILTER (step = -1) AS applied,
    (sum(sum(step)) OVER (PARTITION BY dataset ORDER BY hour_no))::BIGINT AS backlog
FROM hours LEFT JOIN events USING (dataset, hour_no) GROUP BY dataset, hour_no
