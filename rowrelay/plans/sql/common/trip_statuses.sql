trip_statuses AS (
    SELECT coalesce(s.id, t.id) AS id, concat_ws(',',
        if(s.vendorid IS DISTINCT FROM t.vendorid, 'vendorid', NULL),
        if(s.tpep_pickup_datetime IS DISTINCT FROM t.tpep_pickup_datetime, 'tpep_pickup_datetime', NULL),
        if(s.tpep_dropoff_datetime IS DISTINCT FROM t.tpep_dropoff_datetime, 'tpep_dropoff_datetime', NULL),
        if(s.passenger_count::FLOAT IS DISTINCT FROM t.passenger_count::FLOAT, 'passenger_count', NULL),
        if(s.trip_distance::FLOAT IS DISTINCT FROM t.trip_distance::FLOAT, 'trip_distance', NULL),
        if(s.ratecodeid::FLOAT IS DISTINCT FROM t.ratecodeid::FLOAT, 'ratecodeid', NULL),
        if(s.store_and_fwd_flag IS DISTINCT FROM t.store_and_fwd_flag, 'store_and_fwd_flag', NULL),
        if(s.pulocationid IS DISTINCT FROM t.pulocationid, 'pulocationid', NULL),
        if(s.dolocationid IS DISTINCT FROM t.dolocationid, 'dolocationid', NULL),
        if(s.payment_type IS DISTINCT FROM t.payment_type, 'payment_type', NULL),
        if(s.fare_amount::FLOAT IS DISTINCT FROM t.fare_amount::FLOAT, 'fare_amount', NULL),
        if(s.extra::FLOAT IS DISTINCT FROM t.extra::FLOAT, 'extra', NULL),
        if(s.mta_tax::FLOAT IS DISTINCT FROM t.mta_tax::FLOAT, 'mta_tax', NULL),
        if(s.tip_amount::FLOAT IS DISTINCT FROM t.tip_amount::FLOAT, 'tip_amount', NULL),
        if(s.tolls_amount::FLOAT IS DISTINCT FROM t.tolls_amount::FLOAT, 'tolls_amount', NULL),
        if(s.improvement_surcharge::FLOAT IS DISTINCT FROM t.improvement_surcharge::FLOAT, 'improvement_surcharge', NULL),
        if(s.total_amount::FLOAT IS DISTINCT FROM t.total_amount::FLOAT, 'total_amount', NULL),
        if(s.congestion_surcharge::FLOAT IS DISTINCT FROM t.congestion_surcharge::FLOAT, 'congestion_surcharge', NULL),
        if(s.airport_fee::FLOAT IS DISTINCT FROM t.airport_fee::FLOAT, 'airport_fee', NULL),
        if(s.created_at IS DISTINCT FROM t.created_at, 'created_at', NULL)
    ) AS unequal,
    CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' WHEN unequal <> '' THEN 'different' ELSE 'equal' END AS status
    FROM source_trips s FULL JOIN target_trips t ON s.id = t.id
)
