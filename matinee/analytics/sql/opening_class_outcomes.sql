-- Per decade and opening class, how common it is and how its films end up.
-- uses: films_with_opening_class
SELECT
    release_decade,
    tipo_arranque,
    count(*) AS peliculas,
    count(*) / sum(count(*)) OVER (PARTITION BY release_decade) AS decade_share,
    sum(first_week_us_sales) FILTER (first_week_us_sales > 0)
        / sum(us_box_office) FILTER (first_week_us_sales > 0) AS week_share,
    median(CASE WHEN production_budget > 0 THEN (global_box_office - production_budget) / production_budget END)
        AS roi_mediana,
    avg(imdb_rating) FILTER (imdb_rating BETWEEN 0 AND 10) AS rating_promedio
FROM films_with_opening_class
GROUP BY release_decade, tipo_arranque
