-- Each genre's seasons by mean revenue.
-- uses: films_with_season
SELECT
    genre,
    temporada,
    count(*) AS peliculas,
    avg(global_box_office) AS revenue_promedio,
    avg(global_box_office) / any_value(genre_mean) AS lift,
    rank() OVER (PARTITION BY genre ORDER BY avg(global_box_office) DESC)::INTEGER AS place
FROM (
    SELECT *, avg(global_box_office) OVER (PARTITION BY genre) AS genre_mean
    FROM films_with_season
    WHERE global_box_office > 0 AND temporada <> 'sin_fecha'
)
GROUP BY genre, temporada
