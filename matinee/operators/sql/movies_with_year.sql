-- The raw movie rows that have a readable year, as an integer.
-- uses: movie_cells
SELECT *
FROM (
    SELECT * REPLACE (TRY_CAST(trunc(TRY_CAST(release_year AS DOUBLE)) AS INTEGER) AS release_year)
    FROM movie_cells
)
WHERE release_year IS NOT NULL
