-- The film columns of every record in the delivered movies files.
-- uses: delivered_records
SELECT
    file_id,
    dialect,
    cells,
    cells['title'] AS title,
    cells['genre'] AS genre,
    cells['director'] AS director,
    cells['release_year'] AS release_year,
    cells['release_date'] AS release_date,
    cells['production_budget'] AS production_budget,
    cells['us_box_office'] AS us_box_office,
    cells['global_box_office'] AS global_box_office,
    cells['opening_day_sales'] AS opening_day_sales,
    cells['first_week_us_sales'] AS first_week_us_sales,
    cells['imdb_rating'] AS imdb_rating,
    cells['rotten_tomatoes_score'] AS rotten_tomatoes_score,
    cells['synopsis'] AS synopsis
FROM delivered_records
WHERE source_name = 'movies'
