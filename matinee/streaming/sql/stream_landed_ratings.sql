-- Each delivered ratings file, cleaned on its own.
-- uses: delivered_records
SELECT
    file_id,
    cells['title'] AS title,
    TRY_CAST(cells['rating'] AS DOUBLE) AS rating,
    TRY_CAST(trunc(TRY_CAST(cells['year'] AS DOUBLE)) AS INTEGER) AS year,
    cells['votes'] AS votes
FROM (SELECT DISTINCT * FROM delivered_records WHERE source_name = 'ratings')
WHERE title IS NOT NULL
