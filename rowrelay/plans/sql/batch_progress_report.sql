-- uses: batches
SELECT stream_name, batch_id, make_timestamptz(started_ms * 1000) AS started_at, records, gap_ms,
    if(gap_ms > 0, records * 1000 / gap_ms, NULL) AS records_per_second, duration_ms
FROM batches
