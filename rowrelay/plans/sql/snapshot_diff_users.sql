-- uses: user_differences
SELECT id, CASE status WHEN 'missing' THEN 'c' WHEN 'extra' THEN 'd' ELSE 'u' END AS op,
    target_row.name AS before_name, target_row.email AS before_email, target_row.created_at AS before_created_at,
    source_row.name AS after_name, source_row.email AS after_email, source_row.created_at AS after_created_at
FROM user_differences
