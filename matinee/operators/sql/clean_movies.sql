-- The films: distinct raw rows with a title, a genre and a year, and with their numbers converted.
-- uses: distinct_movies
SELECT *, (release_year // 10 * 10) || 's' AS release_decade
FROM (
    SELECT * REPLACE (
        TRY_CAST(trunc(TRY_CAST(release_year AS DOUBLE)) AS INTEGER) AS release_year,
        coalesce(nullif(TRY_CAST(production_budget AS DOUBLE), 'NaN'), 0) AS production_budget,
        coalesce(nullif(TRY_CAST(us_box_office AS DOUBLE), 'NaN'), 0) AS us_box_office,
        coalesce(nullif(TRY_CAST(global_box_office AS DOUBLE), 'NaN'), 0) AS global_box_office,
        coalesce(nullif(TRY_CAST(opening_day_sales AS DOUBLE), 'NaN'), 0) AS opening_day_sales,
        coalesce(nullif(TRY_CAST(first_week_us_sales AS DOUBLE), 'NaN'), 0) AS first_week_us_sales,
        TRY_CAST(imdb_rating AS DOUBLE) AS imdb_rating,
        TRY_CAST(rotten_tomatoes_score AS DOUBLE) AS rotten_tomatoes_score
    )
    FROM distinct_movies
)
WHERE title IS NOT NULL AND genre IS NOT NULL AND release_year IS NOT NULL
