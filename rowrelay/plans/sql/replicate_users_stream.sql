-- uses: log, changes, user_changes
SELECT new_row.* FROM last_user_changes WHERE op <> 'd'
UNION ALL BY NAME
SELECT * FROM target_users WHERE id NOT IN (SELECT id FROM user_changes)
