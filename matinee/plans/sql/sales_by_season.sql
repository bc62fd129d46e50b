-- Total and mean revenue per release season.
-- uses: films_with_season
SELECT
    temporada,
    sum(global_box_office) AS revenue_total,
    avg(global_box_office) AS revenue_promedio,
    count(*) AS peliculas
FROM films_with_season
GROUP BY temporada
ORDER BY revenue_total DESC, temporada
