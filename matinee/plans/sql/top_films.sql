-- The 100 highest-grossing films.
-- uses: clean_movies
SELECT title, genre, release_year, global_box_office
FROM clean_movies
ORDER BY global_box_office DESC, title, genre, release_year
LIMIT 100
