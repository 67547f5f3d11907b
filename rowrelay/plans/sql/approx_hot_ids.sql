-- uses: log, changes
SELECT dataset, id, count(*) AS estimated_changes, (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS dataset_changes
FROM changes JOIN change_messages USING (topic, msg_partition, msg_offset)
GROUP BY dataset, id QUALIFY estimated_changes * 500 >= dataset_changes
