-- Titles and years that are listed more than once.
-- uses: clean_movies
SELECT
    title,
    release_year,
    count(*) AS peliculas,
    count(DISTINCT film) AS variants,
    count(DISTINCT director) AS directors,
    sum(global_box_office) AS revenue_total,
    sum(global_box_office) - max(global_box_office) AS revenue_surplus
FROM clean_movies AS film
GROUP BY title, release_year
HAVING count(*) > 1
