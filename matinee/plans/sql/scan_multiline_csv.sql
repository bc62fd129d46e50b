-- The records of the movies files whose cells may span lines.
-- uses: delivered_movies
SELECT * EXCLUDE (dialect, cells) FROM delivered_movies WHERE dialect = 'doubled'
