-- uses: finite_files
SELECT row_number() OVER (ORDER BY row_no) AS id, * EXCLUDE (row_no, file_name),
    TIMESTAMPTZ '2024-08-01 00:00:00+00' AS created_at
FROM finite_files
WHERE regexp_full_match(file_name, '(yellow|green)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
    AND coalesce(length(store_and_fwd_flag), 0) <= 1
