-- uses: finite_files
WITH filed AS (
    SELECT file_name, ride, count(*) AS copies
    FROM (SELECT file_name, struct_pack(*COLUMNS(* EXCLUDE (row_no, file_name))) AS ride FROM finite_files) GROUP BY ALL
), loaded AS (
    SELECT ride, count(*) AS stored_copies
    FROM (SELECT struct_pack(*COLUMNS(* EXCLUDE (id, created_at))) AS ride FROM source_trips) GROUP BY ALL
)
SELECT file_name, sum(copies)::BIGINT AS file_rows, sum(least(copies, coalesce(stored_copies, 0)))::BIGINT AS found_rows,
    file_rows - found_rows AS unmatched_rows, sum(greatest(stored_copies - copies, 0))::BIGINT AS surplus_rows
FROM filed LEFT JOIN loaded ON filed.ride IS NOT DISTINCT FROM loaded.ride
GROUP BY file_name
