-- Film count, revenue and mean rating per director.
-- uses: credited_films
SELECT
    director,
    count(*) AS peliculas,
    avg(global_box_office) AS revenue_promedio,
    sum(global_box_office) AS revenue_total,
    avg(imdb_rating) AS rating_promedio
FROM credited_films
GROUP BY director
