-- uses: batches
WITH expected AS (
    SELECT stream_name, max(batch_id) AS last_id, unnest(generate_series(min(batch_id), max(batch_id))) AS batch_id
    FROM log_files GROUP BY stream_name
)
SELECT stream_name, batch_id,
    CASE WHEN o.kind IS NULL THEN 'no_offsets' WHEN started_ms IS NULL THEN 'bad_offsets'
         WHEN c.kind IS NULL THEN 'no_commit' ELSE 'bad_commit' END AS fault,
    batch_id = last_id AS is_last
FROM expected
LEFT JOIN (SELECT * FROM log_files WHERE kind = 'offsets') o USING (stream_name, batch_id)
LEFT JOIN (SELECT * FROM log_files WHERE kind = 'commits') c USING (stream_name, batch_id)
LEFT JOIN planned USING (stream_name, batch_id)
WHERE committed_at IS NULL
