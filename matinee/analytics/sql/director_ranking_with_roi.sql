-- The director ranking with each director's mean return.
-- uses: credited_films
SELECT
    director,
    count(*) AS peliculas,
    avg(global_box_office) AS revenue_promedio,
    sum(global_box_office) AS revenue_total,
    avg(CASE WHEN production_budget > 0 THEN (global_box_office - production_budget) / production_budget END)
        AS roi_promedio,
    avg(imdb_rating) AS rating_promedio,
    revenue_promedio * ln(1 + peliculas) AS score_ponderado
FROM credited_films
GROUP BY director
ORDER BY score_ponderado DESC, director
