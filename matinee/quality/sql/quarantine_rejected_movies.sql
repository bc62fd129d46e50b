-- Each distinct raw row of which cleaning drops any copy, with the reason.
-- uses: movie_cells
SELECT * EXCLUDE (copies),
    CASE
        WHEN title IS NULL THEN 'no_title'
        WHEN genre IS NULL THEN 'no_genre'
        WHEN TRY_CAST(trunc(TRY_CAST(release_year AS DOUBLE)) AS INTEGER) IS NULL THEN 'bad_year'
        ELSE 'repeat'
    END AS reason,
    if(reason = 'repeat', copies - 1, copies) AS dropped_rows
FROM (SELECT *, count(*) AS copies FROM movie_cells GROUP BY ALL)
WHERE dropped_rows > 0
