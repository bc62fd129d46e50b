-- Every numeric cell of the catalogue and of the later exports, with the number that it holds.
SELECT is_new, column_name, nullif(written, '') AS cell, TRY_CAST(written AS DOUBLE) AS parsed,
    nullif(parsed, 'NaN') AS number
FROM (SELECT *, false AS is_new FROM movies UNION ALL BY NAME SELECT *, true AS is_new FROM movie_updates)
UNPIVOT INCLUDE NULLS (
    written FOR column_name IN (
        release_year, production_budget, us_box_office, global_box_office,
        opening_day_sales, first_week_us_sales, imdb_rating, rotten_tomatoes_score
    )
)
