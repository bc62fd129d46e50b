-- The director ranking with each director under their most used spelling.
-- uses: credited_films, label_variants
SELECT
    coalesce(preferred, film.director) AS director,
    count(*) AS peliculas,
    avg(global_box_office) AS revenue_promedio,
    sum(global_box_office) AS revenue_total,
    avg(imdb_rating) AS rating_promedio,
    avg(global_box_office) * ln(1 + count(*)) AS score_ponderado
FROM credited_films AS film LEFT JOIN label_variants ON column_name = 'director' AND spelling = film.director
GROUP BY ALL
ORDER BY score_ponderado DESC, director
