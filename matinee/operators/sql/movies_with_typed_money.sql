-- The raw movie rows with their money as numbers; missing, unreadable and NaN give 0.
-- uses: movie_cells
SELECT * REPLACE (
    coalesce(nullif(TRY_CAST(production_budget AS DOUBLE), 'NaN'), 0) AS production_budget,
    coalesce(nullif(TRY_CAST(us_box_office AS DOUBLE), 'NaN'), 0) AS us_box_office,
    coalesce(nullif(TRY_CAST(global_box_office AS DOUBLE), 'NaN'), 0) AS global_box_office,
    coalesce(nullif(TRY_CAST(opening_day_sales AS DOUBLE), 'NaN'), 0) AS opening_day_sales,
    coalesce(nullif(TRY_CAST(first_week_us_sales AS DOUBLE), 'NaN'), 0) AS first_week_us_sales
)
FROM movie_cells
