-- The names, narrowest type and filled cells of every column of every delivered file.
-- uses: delivered_texts, delivered_headers
WITH header_columns AS (
    SELECT file_id, generate_subscripts(header_names, 1)::INTEGER AS column_no,
        unnest(header_names) AS header_name, unnest(column_names) AS column_name
    FROM delivered_headers
    WHERE is_readable
),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM delivered_texts
    WHERE is_record
),
tested AS (
    SELECT *,
        regexp_full_match(cell, '[+-]?\d+') AS is_whole,
        regexp_full_match(cell, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *') AS is_number,
        regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?')
            AND TRY_CAST(regexp_extract(cell, '^[\d-]+') AS DATE) IS NOT NULL AS is_time
    FROM cells
    WHERE cell <> ''
)
SELECT file_id, header_columns.column_no, header_name, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(is_whole AND TRY_CAST(cell AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_whole AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(is_time AND length(cell) = 10) THEN 'date'
        WHEN bool_and(is_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled_cells
FROM header_columns LEFT JOIN tested USING (file_id, column_no)
GROUP BY ALL
