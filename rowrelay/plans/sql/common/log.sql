-- Each message once, with the dataset of its topic, if there is one.
log AS MATERIALIZED (
    SELECT DISTINCT m.*, d.dataset
    FROM change_messages m LEFT JOIN (SELECT DISTINCT dataset, topic FROM dataset_columns) d USING (topic)
)
