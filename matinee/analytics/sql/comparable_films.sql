-- Every film against the films of its genre from the five years before, with half to twice its budget.
-- uses: clean_movies
WITH known AS (
    SELECT title, genre, release_year, production_budget, global_box_office
    FROM clean_movies
    WHERE production_budget > 0 AND global_box_office > 0
),
benchmarks AS (
    SELECT own.*, count(other.title) AS comparables, avg(other.global_box_office) AS comparable_revenue
    FROM (SELECT DISTINCT genre, release_year, production_budget FROM known) AS own
    LEFT JOIN known AS other
        ON other.genre = own.genre
        AND other.release_year BETWEEN own.release_year::BIGINT - 5 AND own.release_year::BIGINT - 1
        AND other.production_budget BETWEEN own.production_budget / 2 AND own.production_budget * 2
    GROUP BY ALL
)
SELECT *, global_box_office / comparable_revenue AS performance
FROM known JOIN benchmarks USING (genre, release_year, production_budget)
