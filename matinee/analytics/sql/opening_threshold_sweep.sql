-- Per genre and whole percentage, the films and US revenue whose opening ratio is at least that.
-- uses: films_with_opening_ratio
SELECT
    genre,
    threshold_pct::INTEGER AS threshold_pct,
    count(*) FILTER (ratio_arranque >= threshold_pct / 100) AS peliculas,
    peliculas / count(*) AS film_share,
    sum(if(ratio_arranque >= threshold_pct / 100, us_box_office, 0)) AS us_revenue
FROM (SELECT *, unnest(generate_series(1, 50)) AS threshold_pct FROM films_with_opening_ratio)
GROUP BY genre, threshold_pct
