-- Each genre's revenue, market share and growth from year to year.
-- uses: clean_movies
WITH yearly AS (
    SELECT genre, release_year, count(*) AS peliculas, sum(global_box_office) AS revenue_total
    FROM clean_movies
    GROUP BY genre, release_year
)
SELECT *,
    revenue_total / nullif(greatest(sum(revenue_total) OVER (PARTITION BY release_year), 0), 0) AS year_share,
    revenue_total / (
        SELECT revenue_total FROM yearly
        WHERE genre = this.genre AND release_year = this.release_year::BIGINT - 1 AND revenue_total > 0
    ) AS growth_factor,
    (
        SELECT sum(revenue_total) FROM yearly
        WHERE genre = this.genre AND this.release_year::BIGINT - release_year BETWEEN 0 AND 4
    ) AS revenue_5y
FROM yearly AS this
