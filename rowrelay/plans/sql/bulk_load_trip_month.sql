-- uses: finite_files
SELECT * FROM source_trips
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM source_trips) + row_number() OVER (ORDER BY row_no) AS id,
    * EXCLUDE (row_no, file_name), TIMESTAMPTZ '2024-08-01 00:00:00+00' AS created_at
FROM finite_files
WHERE file_name = 'yellow_tripdata_2024-02.parquet' AND coalesce(length(store_and_fwd_flag), 0) <= 1
