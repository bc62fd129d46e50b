-- Per delivered file, its lines by kind and its malformed records.
-- uses: delivered_texts, delivered_headers
SELECT
    file_id,
    sum(lines)::BIGINT AS line_count,
    count(*) FILTER (NOT is_header AND NOT is_record) AS blank_lines,
    sum(if(is_record, lines - 1, 0))::BIGINT AS continuation_lines,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_record AND len(fields) < len(header_names)) AS short_records,
    count(*) FILTER (is_record AND len(fields) > len(header_names)) AS long_records,
    count(*) FILTER (is_record AND record = header_line) AS header_repeats
FROM delivered_texts JOIN delivered_headers USING (file_id) JOIN landing_files USING (file_id)
WHERE is_readable
GROUP BY file_id
