user_differences AS (
    SELECT coalesce(s.id, t.id) AS id, s AS source_row, t AS target_row,
        CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS status
    FROM source_users s FULL JOIN target_users t ON s.id = t.id
    WHERE s.id IS DISTINCT FROM t.id OR s.name IS DISTINCT FROM t.name OR s.email IS DISTINCT FROM t.email
        OR s.created_at IS DISTINCT FROM t.created_at
)
