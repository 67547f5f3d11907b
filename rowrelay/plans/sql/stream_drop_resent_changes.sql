-- uses: log, changes
SELECT dataset, msg_partition, msg_offset, tx, seq, op, id, if(tx IS NULL OR seq IS NULL, 1, count(*) OVER same) AS times_sent
FROM changes WINDOW same AS (PARTITION BY dataset, tx, seq, op, id)
QUALIFY tx IS NULL OR seq IS NULL OR row_number() OVER (same ORDER BY msg_partition, msg_offset) = 1
