documents AS MATERIALIZED (
    SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM log WHERE dataset IS NOT NULL)
),
-- One row per message, image and declared field, with the typed value in the column for its type.
fields AS MATERIALIZED (
    SELECT *, text IS NULL OR type_name = 'StringType' OR coalesce(whole, number, epoch(instant)) IS NOT NULL AS fits
    FROM (
        SELECT *,
            CASE WHEN kind NOT IN ('BIGINT', 'UBIGINT') THEN NULL
                 WHEN type_name = 'LongType' THEN try_cast(text AS BIGINT)
                 WHEN type_name = 'IntegerType' THEN try_cast(text AS INTEGER) END AS whole,
            CASE WHEN type_name = 'DoubleType' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
            CASE WHEN type_name <> 'TimestampType' THEN NULL
                 WHEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                     THEN make_timestamptz(text::BIGINT * 1000)
                 WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                      AND text NOT LIKE '0000%' THEN try_cast(text AS TIMESTAMPTZ) END AS instant
        FROM (
            SELECT dataset, msg_partition, msg_offset, image, field_name, type_name, max_length,
                json_type(content, '$.' || field_name) AS kind, json_extract_string(content, '$.' || field_name) AS text
            FROM (SELECT *, json_extract(doc, '$.' || image) AS content FROM documents, unnest(['before', 'after']) i(image))
            JOIN dataset_columns USING (dataset)
            WHERE json_type(content) = 'OBJECT'
        )
    )
),
decoded AS MATERIALIZED (
    SELECT d.* EXCLUDE (image, numbers), k.whole AS id,
        numbers[1] AS source_ms, numbers[2] AS capture_ms, numbers[3] AS tx, numbers[4] AS seq,
        CASE WHEN msg_value IS NULL THEN 'null_value'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN coalesce(op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
             WHEN k.image IS NULL THEN 'missing_image'
             WHEN k.whole IS NULL THEN 'null_key'
             WHEN (dataset, msg_partition, msg_offset) IN (SELECT (dataset, msg_partition, msg_offset) FROM fields WHERE NOT fits)
                 THEN 'bad_field' END AS reason
    FROM (
        SELECT *, json_extract_string(doc, '$.op') AS op, if(op = 'd', 'before', 'after') AS image,
            [CASE WHEN regexp_full_match(n::VARCHAR, '-?\d+|"\d+"') THEN try_cast(trim(n::VARCHAR, '"') AS BIGINT) END
             FOR n IN json_extract(doc, ['$.source.ts_ms', '$.ts_ms', '$.source.tx', '$.source.seq'])] AS numbers
        FROM documents
    ) d
    LEFT JOIN (SELECT * FROM fields WHERE field_name = 'id') k USING (dataset, msg_partition, msg_offset, image)
),
changes AS (SELECT * EXCLUDE (doc, reason) FROM decoded WHERE reason IS NULL)
