-- uses: log, changes
SELECT dataset, to_timestamp((floor(epoch(msg_timestamp) / 3600) - back) * 3600) AS period_start,
    count(*) AS messages, count(reason) AS invalid_messages
FROM decoded, range(6) hours(back) WHERE msg_value IS NOT NULL
GROUP BY 1, 2 HAVING invalid_messages >= 2 AND invalid_messages * 10 > messages
