SELECT min(id) AS start_id, max(id) + 1 AS end_id, count(*) AS missing_rows
FROM (
    SELECT id, place - row_number() OVER (ORDER BY id) AS run
    FROM (SELECT id, row_number() OVER (ORDER BY id) AS place FROM source_trips) ANTI JOIN target_trips USING (id)
)
GROUP BY run
