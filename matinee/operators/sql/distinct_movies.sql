-- The raw movie rows without exact repeats.
-- uses: movie_cells
SELECT DISTINCT * FROM movie_cells
