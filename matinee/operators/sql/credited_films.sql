-- The films that count toward a director's score.
-- uses: clean_movies
SELECT * FROM clean_movies WHERE director IS NOT NULL AND global_box_office > 0
