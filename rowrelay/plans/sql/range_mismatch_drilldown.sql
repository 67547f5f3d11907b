-- uses: trip_statuses
SELECT range_width, id & -range_width AS range_start,
    count(*) FILTER (status <> 'extra') AS source_rows, count(*) FILTER (status <> 'missing') AS target_rows
FROM trip_statuses, unnest([1048576, 65536, 4096, 256, 16]::BIGINT[]) widths(range_width)
GROUP BY range_width, range_start HAVING bool_or(status <> 'equal')
