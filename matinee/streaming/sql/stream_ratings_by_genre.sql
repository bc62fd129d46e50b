-- Each genre's audience rating, from the ratings that match one of its films.
-- uses: keyed_films, keyed_ratings
SELECT genre, count(*) AS matched_ratings, avg(valid_rating) AS rating_promedio,
    count(DISTINCT (match_key, year)) AS rated_titles
FROM keyed_ratings JOIN (SELECT DISTINCT match_key, year, genre FROM keyed_films) USING (match_key, year)
WHERE valid_rating IS NOT NULL
GROUP BY genre
