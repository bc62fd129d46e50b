-- The header of each file that has one, as written and normalised.
-- uses: delivered_texts
SELECT
    file_id,
    source_name,
    landing_files.dialect IN ('backslash', 'doubled') AS is_readable,
    fields AS header_names,
    [replace(lower(trim(field, ' ')), ' ', '_') FOR field IN fields] AS column_names,
    list_unique(column_names) < len(column_names) AS header_clash
FROM delivered_texts JOIN landing_files USING (file_id)
WHERE is_header
