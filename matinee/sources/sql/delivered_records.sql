-- Each record of a file with a usable header, as a map from column name to cell.
-- uses: delivered_texts, delivered_headers
SELECT file_id, source_name, dialect,
    map(column_names, [nullif(fields[number + 1], '') FOR number IN range(len(column_names))]) AS cells
FROM delivered_texts JOIN delivered_headers USING (file_id)
WHERE is_record AND NOT header_clash
