log_files AS (
    SELECT split_part(file_path, '/', 1) AS stream_name, split_part(file_path, '/', 2) AS kind,
        try_cast(split_part(file_path, '/', 3) AS BIGINT) AS batch_id, string_split(file_text, chr(10)) AS lines, modified_at
    FROM checkpoint_files WHERE regexp_full_match(file_path, '[^/]+/(offsets|commits)/(0|[1-9]\d*)')
),
planned AS MATERIALIZED (
    SELECT o.stream_name, o.batch_id, try(json_extract(o.lines[2], '$.batchTimestampMs')::BIGINT) AS started_ms,
        try(o.lines[3]::JSON::MAP(VARCHAR, MAP(VARCHAR, BIGINT))) AS ends, c.modified_at AS committed_at
    FROM log_files o
    LEFT JOIN (SELECT * FROM log_files WHERE kind = 'commits' AND lines[1] = 'v1') c USING (stream_name, batch_id)
    WHERE o.kind = 'offsets' AND len(o.lines) = 3 AND o.lines[1] = 'v1' AND ends IS NOT NULL
        AND try(json_type(o.lines[2], '$.batchTimestampMs')) IN ('BIGINT', 'UBIGINT')
),
ends AS MATERIALIZED (
    SELECT stream_name, batch_id, committed_at, t.key AS topic, p.key::INTEGER AS msg_partition, p.value AS end_offset
    FROM (SELECT *, unnest(map_entries(t.value)) AS p FROM (SELECT *, unnest(map_entries(ends)) AS t FROM planned))
),
spans AS (
    SELECT e.*, coalesce(b.end_offset, 0) AS start_offset
    FROM ends e LEFT JOIN ends b
        ON b.stream_name = e.stream_name AND b.batch_id = e.batch_id - 1 AND b.topic = e.topic AND b.msg_partition = e.msg_partition
),
batches AS (
    SELECT p.stream_name, p.batch_id, p.started_ms, p.started_ms - b.started_ms AS gap_ms,
        epoch_us(p.committed_at) // 1000 - p.started_ms AS duration_ms,
        CASE WHEN b.batch_id IS NOT NULL THEN (
            SELECT coalesce(sum(end_offset - start_offset), 0)::BIGINT FROM spans s
            WHERE s.stream_name = p.stream_name AND s.batch_id = p.batch_id
        ) END AS records
    FROM planned p LEFT JOIN planned b ON b.stream_name = p.stream_name AND b.batch_id = p.batch_id - 1
),
positions AS (
    SELECT topic, msg_partition, max(end_offset) AS committed_offset FROM ends WHERE committed_at IS NOT NULL GROUP BY ALL
)
