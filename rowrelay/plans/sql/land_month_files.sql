WITH runs(run_no, colour, first_month, last_month, forced) AS (
    VALUES (1, 'yellow', DATE '2023-10-01', DATE '2024-02-01', false), (2, 'yellow', DATE '2024-01-01', DATE '2024-06-01', false),
        (3, 'green', DATE '2024-01-01', DATE '2024-04-01', false), (4, 'yellow', DATE '2024-02-01', DATE '2024-02-01', true)
), requests AS (
    SELECT *, strftime(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)), '%Y-%m') AS ym FROM runs
), sized AS (
    SELECT *, (SELECT count(*) FROM trip_files WHERE file_name = colour || '_tripdata_' || ym || '.parquet') AS landed_rows,
        run_no = min(run_no) OVER (PARTITION BY colour, ym) AS is_first
    FROM requests
)
SELECT run_no, ym, colour,
    CASE WHEN landed_rows = 0 THEN 'unavailable' WHEN is_first OR forced THEN 'written' ELSE 'skipped' END AS status,
    if(status = 'written', landed_rows, 0) AS rows_written, landed_rows
FROM sized
