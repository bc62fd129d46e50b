-- Every film with the number and mean of its ratings.
-- uses: keyed_films, keyed_ratings
SELECT title, genre, release_year, global_box_office, imdb_rating,
    coalesce(found, 0) AS matched_ratings, source_rating
FROM keyed_films
LEFT JOIN (
    SELECT match_key, year, count(valid_rating) AS found, avg(valid_rating) AS source_rating
    FROM keyed_ratings
    GROUP BY match_key, year
) USING (match_key, year)
