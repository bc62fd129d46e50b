-- The records of the movies files that have one record per line.
-- uses: delivered_movies
SELECT * EXCLUDE (dialect, cells) FROM delivered_movies WHERE dialect = 'backslash'
