-- Each delivered movies file, cleaned on its own by the columns that it has.
-- uses: delivered_movies
SELECT * EXCLUDE (dialect, cells), (release_year // 10 * 10) || 's' AS release_decade
FROM (
    SELECT * REPLACE (
        TRY_CAST(trunc(TRY_CAST(release_year AS DOUBLE)) AS INTEGER) AS release_year,
        CASE WHEN map_contains(cells, 'production_budget')
            THEN coalesce(nullif(TRY_CAST(production_budget AS DOUBLE), 'NaN'), 0) END AS production_budget,
        CASE WHEN map_contains(cells, 'us_box_office')
            THEN coalesce(nullif(TRY_CAST(us_box_office AS DOUBLE), 'NaN'), 0) END AS us_box_office,
        CASE WHEN map_contains(cells, 'global_box_office')
            THEN coalesce(nullif(TRY_CAST(global_box_office AS DOUBLE), 'NaN'), 0) END AS global_box_office,
        CASE WHEN map_contains(cells, 'opening_day_sales')
            THEN coalesce(nullif(TRY_CAST(opening_day_sales AS DOUBLE), 'NaN'), 0) END AS opening_day_sales,
        CASE WHEN map_contains(cells, 'first_week_us_sales')
            THEN coalesce(nullif(TRY_CAST(first_week_us_sales AS DOUBLE), 'NaN'), 0) END AS first_week_us_sales,
        TRY_CAST(imdb_rating AS DOUBLE) AS imdb_rating,
        TRY_CAST(rotten_tomatoes_score AS DOUBLE) AS rotten_tomatoes_score
    )
    FROM (SELECT DISTINCT * FROM delivered_movies)
)
WHERE title IS NOT NULL AND genre IS NOT NULL
    AND (release_year IS NOT NULL OR NOT map_contains(cells, 'release_year'))
