-- One master record for each cluster of listings, with the most frequent known value of each column.
-- uses: clean_movies, film_identity_clusters
WITH known AS (
    SELECT * EXCLUDE (title, release_year, release_decade, cluster_size) REPLACE (
        nullif(production_budget, 0) AS production_budget,
        nullif(us_box_office, 0) AS us_box_office,
        nullif(global_box_office, 0) AS global_box_office,
        nullif(opening_day_sales, 0) AS opening_day_sales,
        nullif(first_week_us_sales, 0) AS first_week_us_sales,
        nullif(imdb_rating, 'NaN') AS imdb_rating,
        nullif(rotten_tomatoes_score, 'NaN') AS rotten_tomatoes_score
    )
    FROM clean_movies JOIN film_identity_clusters USING (title, release_year)
),
voted AS (
    SELECT *,
        count(genre) OVER (PARTITION BY cluster_title, cluster_year, genre) AS genre_votes,
        count(director) OVER (PARTITION BY cluster_title, cluster_year, director) AS director_votes,
        count(release_date) OVER (PARTITION BY cluster_title, cluster_year, release_date) AS release_date_votes,
        count(production_budget) OVER (PARTITION BY cluster_title, cluster_year, production_budget)
            AS production_budget_votes,
        count(us_box_office) OVER (PARTITION BY cluster_title, cluster_year, us_box_office) AS us_box_office_votes,
        count(global_box_office) OVER (PARTITION BY cluster_title, cluster_year, global_box_office)
            AS global_box_office_votes,
        count(opening_day_sales) OVER (PARTITION BY cluster_title, cluster_year, opening_day_sales)
            AS opening_day_sales_votes,
        count(first_week_us_sales) OVER (PARTITION BY cluster_title, cluster_year, first_week_us_sales)
            AS first_week_us_sales_votes,
        count(imdb_rating) OVER (PARTITION BY cluster_title, cluster_year, imdb_rating) AS imdb_rating_votes,
        count(rotten_tomatoes_score) OVER (PARTITION BY cluster_title, cluster_year, rotten_tomatoes_score)
            AS rotten_tomatoes_score_votes,
        count(synopsis) OVER (PARTITION BY cluster_title, cluster_year, synopsis) AS synopsis_votes
    FROM known
)
SELECT
    cluster_title AS title,
    first(genre ORDER BY genre_votes DESC, genre DESC) AS genre,
    first(director ORDER BY director_votes DESC, director DESC) AS director,
    cluster_year AS release_year,
    first(release_date ORDER BY release_date_votes DESC, release_date DESC) AS release_date,
    coalesce(first(production_budget ORDER BY production_budget_votes DESC, production_budget DESC), 0)
        AS production_budget,
    coalesce(first(us_box_office ORDER BY us_box_office_votes DESC, us_box_office DESC), 0)
        AS us_box_office,
    coalesce(first(global_box_office ORDER BY global_box_office_votes DESC, global_box_office DESC), 0)
        AS global_box_office,
    coalesce(first(opening_day_sales ORDER BY opening_day_sales_votes DESC, opening_day_sales DESC), 0)
        AS opening_day_sales,
    coalesce(first(first_week_us_sales ORDER BY first_week_us_sales_votes DESC, first_week_us_sales DESC), 0)
        AS first_week_us_sales,
    first(imdb_rating ORDER BY imdb_rating_votes DESC, imdb_rating DESC) AS imdb_rating,
    first(rotten_tomatoes_score ORDER BY rotten_tomatoes_score_votes DESC, rotten_tomatoes_score DESC)
        AS rotten_tomatoes_score,
    first(synopsis ORDER BY synopsis_votes DESC, synopsis DESC) AS synopsis,
    (cluster_year // 10 * 10) || 's' AS release_decade,
    count(*) AS merged_rows
FROM voted
GROUP BY cluster_title, cluster_year
