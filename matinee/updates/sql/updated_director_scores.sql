-- The director scores after the later exports are merged.
-- uses: upsert_movies
SELECT
    director,
    count(*) AS peliculas,
    avg(global_box_office) AS revenue_promedio,
    sum(global_box_office) AS revenue_total,
    revenue_promedio * ln(1 + peliculas) AS score_ponderado
FROM upsert_movies
WHERE director IS NOT NULL AND global_box_office > 0
GROUP BY director
