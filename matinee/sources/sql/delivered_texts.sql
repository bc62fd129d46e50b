-- Every header, and every record and blank line of the readable files, with its fields.
WITH readable AS (
    SELECT * FROM landing_files WHERE header_line IS NOT NULL AND dialect IN ('backslash', 'doubled')
),
marked AS (
    SELECT file_id, dialect, line_id, line_text,
        dialect = 'backslash' OR coalesce(sum(len(string_split(line_text, '"')) - 1) OVER earlier, 0) % 2 = 0 AS starts
    FROM landing_lines JOIN readable USING (file_id)
    WINDOW earlier AS (PARTITION BY file_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
texts AS (
    SELECT file_id, dialect, false AS is_header, string_agg(line_text, chr(10) ORDER BY line_id) AS record,
        count(*) AS lines
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY file_id ORDER BY line_id) AS record_no FROM marked)
    GROUP BY file_id, dialect, record_no
    UNION ALL
    SELECT file_id, dialect, true, header_line, 0 FROM landing_files WHERE header_line IS NOT NULL
),
quoting (is_doubled, inner_quote, inside) AS (
    VALUES (false, '\"', '(?:\\"|[^"])*'), (true, '""', '(?:""|[^"])*')
)
SELECT file_id, dialect, is_header, NOT is_header AND trim(record, ' ') <> '' AS is_record, record, lines,
    [
        if(field[1] = '"', replace(regexp_replace(field, '^"(' || inside || ')"?', '\1'), inner_quote, '"'), field)
        FOR field IN regexp_extract_all(',' || record, ',((?:[^,"]|"' || inside || '"?)*)', 1)
    ] AS fields
FROM texts JOIN quoting ON is_doubled = (dialect = 'doubled')
