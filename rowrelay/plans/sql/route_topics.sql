SELECT topic, if(topic IN ('src.source_db.users', 'src.source_db.trips'), topic[5:], NULL) AS included_table,
    count(*) AS delivered_rows, count(DISTINCT (msg_partition, msg_offset)) AS messages,
    if(included_table IS NULL, 0, messages) AS routed_messages
FROM change_messages GROUP BY topic
