-- uses: log, changes
SELECT dataset, tx, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(DISTINCT id) AS ids, count(DISTINCT msg_partition) AS partitions_used,
    coalesce(max(seq) FILTER (seq >= 0) + 1 - count(DISTINCT seq) FILTER (seq >= 0), 0) AS missing_seqs,
    min(msg_timestamp) AS first_sent, max(msg_timestamp) AS last_sent
FROM changes WHERE tx IS NOT NULL GROUP BY dataset, tx
