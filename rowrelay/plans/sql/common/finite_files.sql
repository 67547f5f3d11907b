finite_files AS (
    SELECT * REPLACE (
        if(isfinite(passenger_count), passenger_count, NULL) AS passenger_count,
        if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
        if(isfinite(ratecodeid), ratecodeid, NULL) AS ratecodeid,
        if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
        if(isfinite(extra), extra, NULL) AS extra,
        if(isfinite(mta_tax), mta_tax, NULL) AS mta_tax,
        if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
        if(isfinite(tolls_amount), tolls_amount, NULL) AS tolls_amount,
        if(isfinite(improvement_surcharge), improvement_surcharge, NULL) AS improvement_surcharge,
        if(isfinite(total_amount), total_amount, NULL) AS total_amount,
        if(isfinite(congestion_surcharge), congestion_surcharge, NULL) AS congestion_surcharge,
        if(isfinite(airport_fee), airport_fee, NULL) AS airport_fee
    ) FROM trip_files
)
