SELECT id, name, email, created_at FROM source_users
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM source_users) + j, 'user' || j, 'email' || j || '@example.com',
    TIMESTAMPTZ '2024-08-01 00:00:00+00'
FROM generate_series(1, 10000) numbers(j)
