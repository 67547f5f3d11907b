SELECT file_name,
    CASE WHEN NOT regexp_full_match(file_name, '(yellow|green)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet') THEN 'bad_name'
         WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
         WHEN strftime(make_timestamp(epoch_us(tpep_pickup_datetime)), '%Y-%m') <> file_name[-15:-9] THEN 'wrong_month'
         WHEN length(store_and_fwd_flag) > 1 THEN 'long_flag' ELSE 'accepted' END AS outcome,
    count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM trip_files GROUP BY ALL
