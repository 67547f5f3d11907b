-- uses: log, changes, user_changes, batches, user_differences
SELECT id, status AS difference,
    CASE WHEN op IS NULL THEN 'never_captured'
         WHEN NOT if(op = 'd', status = 'extra', status <> 'extra' AND new_row IS NOT DISTINCT FROM source_row) THEN 'log_behind'
         WHEN msg_offset >= coalesce(committed_offset, 0) THEN 'pending' ELSE 'misapplied' END AS cause,
    msg_partition, msg_offset
FROM user_differences LEFT JOIN last_user_changes USING (id) LEFT JOIN positions USING (topic, msg_partition)
