-- How unequally each genre's revenue is spread over its films.
-- uses: clean_movies
WITH placed AS (
    SELECT genre, global_box_office AS revenue,
        count(*) OVER (PARTITION BY genre) AS films,
        sum(revenue) OVER (PARTITION BY genre) AS total,
        row_number() OVER best_first AS place,
        sum(revenue) OVER best_first AS earned
    FROM clean_movies
    WHERE global_box_office > 0
    WINDOW best_first AS (PARTITION BY genre ORDER BY global_box_office DESC ROWS UNBOUNDED PRECEDING)
)
SELECT
    genre,
    count(*) AS peliculas,
    sum(revenue) AS revenue_total,
    sum((films + 1 - 2 * place) * revenue) / (count(*) * sum(revenue)) AS gini,
    min(place) FILTER (5 * earned >= 4 * total) AS films_for_80,
    sum(revenue) FILTER (place <= ceil(films / 100)) / sum(revenue) AS top_share
FROM placed
GROUP BY genre
