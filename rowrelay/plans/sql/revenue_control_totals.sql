WITH trips AS (
    SELECT side, coalesce(strftime(make_timestamp(epoch_us(tpep_pickup_datetime)), '%Y-%m'), 'unknown') AS month_text,
        coalesce(vendorid::VARCHAR, 'unknown') AS vendor_text, round(total_amount * 100)::BIGINT AS cents
    FROM (SELECT 'source' AS side, * FROM source_trips UNION ALL SELECT 'target', * FROM target_trips)
)
SELECT coalesce(month_text, 'all') AS ym, coalesce(vendor_text, 'all') AS vendor,
    count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows,
    coalesce(sum(cents) FILTER (side = 'source'), 0)::BIGINT AS source_cents,
    coalesce(sum(cents) FILTER (side = 'target'), 0)::BIGINT AS target_cents, source_cents - target_cents AS gap_cents
FROM trips GROUP BY ROLLUP (month_text, vendor_text)
