-- Each director's score before and after every year in which they released a film.
-- uses: credited_films
SELECT *, lag(release_year) OVER career AS previous_year, lag(score_to_date) OVER career AS score_before
FROM (
    SELECT director, release_year, count(*) AS peliculas, sum(global_box_office) AS revenue_total,
        sum(count(*)) OVER so_far::BIGINT AS films_to_date,
        sum(sum(global_box_office)) OVER so_far / films_to_date * ln(1 + films_to_date) AS score_to_date
    FROM credited_films
    GROUP BY director, release_year
    WINDOW so_far AS (PARTITION BY director ORDER BY release_year)
)
WINDOW career AS (PARTITION BY director ORDER BY release_year)
