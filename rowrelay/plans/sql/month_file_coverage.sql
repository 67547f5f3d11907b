WITH wanted AS (
    SELECT colour, strftime(month, '%Y-%m') AS ym, day(last_day(month)) AS days
    FROM unnest(['yellow', 'green']) c(colour), generate_series(DATE '2023-09-01', DATE '2024-07-01', INTERVAL 1 MONTH) m(month)
), pickups AS (
    SELECT file_name, make_timestamp(epoch_us(tpep_pickup_datetime))::DATE AS pickup FROM trip_files
)
SELECT colour, ym, count(file_name) AS file_rows, count(file_name) - count(pickup) AS undated_rows,
    count(*) FILTER (strftime(pickup, '%Y-%m') <> ym) AS stray_rows,
    (days - count(DISTINCT pickup) FILTER (strftime(pickup, '%Y-%m') = ym))::INTEGER AS empty_days,
    count(file_name) = 0 AS is_missing
FROM wanted LEFT JOIN pickups ON file_name = colour || '_tripdata_' || ym || '.parquet'
GROUP BY colour, ym, days
