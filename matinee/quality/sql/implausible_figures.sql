-- One row for each film and each plausibility rule that it breaks.
-- uses: films_with_day
SELECT *
FROM (
    SELECT title, genre, release_year, unnest([
        CASE WHEN year(release_day) <> release_year THEN 'date_year' END,
        CASE WHEN first_week_us_sales > 0 AND opening_day_sales > first_week_us_sales THEN 'day_above_week' END,
        CASE WHEN us_box_office > 0 AND first_week_us_sales > us_box_office THEN 'week_above_us' END,
        CASE WHEN global_box_office > 0 AND us_box_office > global_box_office THEN 'us_above_global' END,
        CASE
            WHEN least(production_budget, us_box_office, global_box_office, opening_day_sales, first_week_us_sales) < 0
            THEN 'negative_money'
        END,
        CASE
            WHEN imdb_rating NOT BETWEEN 0 AND 10 OR rotten_tomatoes_score NOT BETWEEN 0 AND 100
            THEN 'rating_range'
        END
    ]) AS rule_name
    FROM films_with_day
)
WHERE rule_name IS NOT NULL
