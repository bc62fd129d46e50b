-- The raw movie rows that have a title and a genre.
-- uses: movie_cells
SELECT * FROM movie_cells WHERE title IS NOT NULL AND genre IS NOT NULL
