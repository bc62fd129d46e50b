-- Revenue and return by genre, decade and season, with all subtotals.
-- uses: film_scorecard
SELECT
    genre, release_decade, temporada,
    count(*) AS peliculas,
    count(DISTINCT director) AS directors,
    sum(global_box_office) AS revenue_total,
    avg(roi) AS roi_promedio,
    median(roi) AS roi_mediana
FROM film_scorecard
GROUP BY CUBE (genre, release_decade, temporada)
HAVING count(*) > 0
