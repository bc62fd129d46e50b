-- The ten best-scoring directors of each genre.
-- uses: credited_films
WITH scored AS (
    SELECT genre, director, count(*) AS peliculas, avg(global_box_office) AS revenue_promedio,
        revenue_promedio * ln(1 + peliculas) AS score_ponderado
    FROM credited_films
    GROUP BY genre, director
)
SELECT
    genre,
    row_number() OVER (PARTITION BY genre ORDER BY score_ponderado DESC, director)::INTEGER AS place,
    director, peliculas, revenue_promedio, score_ponderado,
    peliculas / sum(peliculas) OVER (PARTITION BY director) AS genre_focus
FROM scored
QUALIFY place <= 10
