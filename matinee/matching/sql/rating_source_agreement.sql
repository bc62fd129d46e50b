-- Per decade, the titles that each source has and how far their ratings differ.
-- uses: keyed_films, keyed_ratings
WITH film_items AS (
    SELECT match_key, year, true AS is_film, avg(imdb_rating) FILTER (imdb_rating BETWEEN 0 AND 10) AS movie
    FROM keyed_films
    WHERE match_key IS NOT NULL
    GROUP BY match_key, year
),
rating_items AS (
    SELECT match_key, year, true AS is_rated, avg(valid_rating) AS source FROM keyed_ratings GROUP BY match_key, year
)
SELECT
    (year // 10 * 10) || 's' AS release_decade,
    count(*) FILTER (is_rated IS NULL) AS only_movies,
    count(*) FILTER (is_film IS NULL) AS only_ratings,
    count(*) FILTER (is_film AND is_rated) AS in_both,
    count(movie - source) AS compared,
    avg(movie) FILTER (source IS NOT NULL) AS movie_mean,
    avg(source) FILTER (movie IS NOT NULL) AS source_mean,
    avg(abs(movie - source)) AS mean_gap
FROM film_items FULL JOIN rating_items USING (match_key, year)
GROUP BY release_decade
