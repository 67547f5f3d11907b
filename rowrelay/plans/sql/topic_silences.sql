SELECT topic, msg_timestamp AS silent_from, lead(msg_timestamp) OVER (PARTITION BY topic ORDER BY msg_timestamp) AS silent_until,
    (epoch_us(coalesce(silent_until, log_end)) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM (SELECT DISTINCT topic, msg_timestamp, max(msg_timestamp) OVER () AS log_end FROM change_messages)
QUALIFY epoch_us(coalesce(silent_until, log_end)) - epoch_us(silent_from) > 3600000000
