-- uses: log, changes
SELECT msg_partition, msg_offset, lower(field_name) AS column_name, id,
    coalesce(b.number, b.whole) AS old_number, coalesce(a.number, a.whole) AS new_number,
    b.instant AS old_time, a.instant AS new_time,
    if(b.type_name = 'StringType', b.text, NULL) AS old_text, if(a.type_name = 'StringType', a.text, NULL) AS new_text
FROM changes
JOIN (SELECT * FROM fields WHERE image = 'before') b USING (dataset, msg_partition, msg_offset)
JOIN (SELECT * FROM fields WHERE image = 'after') a USING (dataset, msg_partition, msg_offset, field_name)
WHERE dataset = 'trips' AND op = 'u' AND field_name <> 'id'
    AND (old_number IS DISTINCT FROM new_number OR old_time IS DISTINCT FROM new_time OR old_text IS DISTINCT FROM new_text)
