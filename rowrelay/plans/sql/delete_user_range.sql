SELECT * FROM source_users WHERE id < 1 OR id >= 100000
