-- uses: log, changes, trip_changes
SELECT coalesce(new_row.pulocationid, -1) AS pulocationid,
    coalesce(strftime(make_timestamp(epoch_us(new_row.tpep_pickup_datetime)), '%Y-%m'), 'unknown') AS ym, count(*) AS trips,
    coalesce(sum(round(new_row.total_amount * 100)::BIGINT), 0)::BIGINT AS total_cents,
    coalesce(sum(round(new_row.tip_amount * 100)::BIGINT), 0)::BIGINT AS tip_cents
FROM last_trip_changes WHERE op <> 'd' GROUP BY 1, 2
