trip_images AS MATERIALIZED (
    SELECT dataset, msg_partition, msg_offset, image, struct_pack(
        id := max(CASE WHEN field_name = 'id' THEN whole END),
        vendorid := max(CASE WHEN field_name = 'VendorID' THEN whole::INTEGER END),
        tpep_pickup_datetime := max(CASE WHEN field_name = 'tpep_pickup_datetime' THEN instant END),
        tpep_dropoff_datetime := max(CASE WHEN field_name = 'tpep_dropoff_datetime' THEN instant END),
        passenger_count := max(CASE WHEN field_name = 'passenger_count' THEN number END),
        trip_distance := max(CASE WHEN field_name = 'trip_distance' THEN number END),
        ratecodeid := max(CASE WHEN field_name = 'RatecodeID' THEN number END),
        store_and_fwd_flag := max(CASE WHEN field_name = 'store_and_fwd_flag' THEN text END),
        pulocationid := max(CASE WHEN field_name = 'PULocationID' THEN whole::INTEGER END),
        dolocationid := max(CASE WHEN field_name = 'DOLocationID' THEN whole::INTEGER END),
        payment_type := max(CASE WHEN field_name = 'payment_type' THEN whole::INTEGER END),
        fare_amount := max(CASE WHEN field_name = 'fare_amount' THEN number END),
        extra := max(CASE WHEN field_name = 'extra' THEN number END),
        mta_tax := max(CASE WHEN field_name = 'mta_tax' THEN number END),
        tip_amount := max(CASE WHEN field_name = 'tip_amount' THEN number END),
        tolls_amount := max(CASE WHEN field_name = 'tolls_amount' THEN number END),
        improvement_surcharge := max(CASE WHEN field_name = 'improvement_surcharge' THEN number END),
        total_amount := max(CASE WHEN field_name = 'total_amount' THEN number END),
        congestion_surcharge := max(CASE WHEN field_name = 'congestion_surcharge' THEN number END),
        airport_fee := max(CASE WHEN field_name = 'Airport_fee' THEN number END),
        created_at := max(CASE WHEN field_name = 'created_at' THEN instant END)
    ) AS typed
    FROM fields WHERE dataset = 'trips' GROUP BY dataset, msg_partition, msg_offset, image
),
trip_messages AS (
    SELECT d.* EXCLUDE (doc), b.typed AS old_row, a.typed AS new_row
    FROM decoded d
    LEFT JOIN (SELECT * FROM trip_images WHERE image = 'before') b USING (dataset, msg_partition, msg_offset)
    LEFT JOIN (SELECT * FROM trip_images WHERE image = 'after') a USING (dataset, msg_partition, msg_offset)
    WHERE dataset = 'trips'
),
trip_changes AS (SELECT * FROM trip_messages WHERE reason IS NULL),
last_trip_changes AS (
    SELECT * FROM trip_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
