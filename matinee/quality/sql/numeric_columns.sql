-- The names of the numeric movie columns.
SELECT unnest([
    'release_year', 'production_budget', 'us_box_office', 'global_box_office',
    'opening_day_sales', 'first_week_us_sales', 'imdb_rating', 'rotten_tomatoes_score'
]) AS column_name
