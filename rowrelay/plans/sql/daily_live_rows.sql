-- uses: log, changes
WITH steps AS (
    SELECT dataset, make_timestamp(epoch_us(msg_timestamp))::DATE AS change_date, op <> 'd' AS present,
        lag(op <> 'd', 1, false) OVER (PARTITION BY dataset, id ORDER BY msg_partition, msg_offset) AS was_present
    FROM changes
), days AS (
    SELECT dataset, unnest(generate_series(min(change_date), max(change_date), INTERVAL 1 DAY))::DATE AS change_date
    FROM steps GROUP BY dataset
)
SELECT *, (sum(added - removed) OVER (PARTITION BY dataset ORDER BY change_date))::BIGINT AS live_rows
FROM (
    SELECT dataset, change_date, count(*) FILTER (present > was_present) AS added, count(*) FILTER (present < was_present) AS removed
    FROM days LEFT JOIN steps USING (dataset, change_date) GROUP BY ALL
)
