-- uses: batches
SELECT stream_name, count(*) AS batches,
    if(count(DISTINCT records) > 1, regr_intercept(duration_ms, records), NULL) AS fixed_ms,
    if(count(DISTINCT records) > 1, regr_slope(duration_ms, records), NULL) AS per_record_ms,
    fixed_ms + 2000 * per_record_ms AS cap_ms, cap_ms <= 3000 AS fits_trigger
FROM batches WHERE records IS NOT NULL AND duration_ms IS NOT NULL GROUP BY stream_name
