-- The movie rows before cleaning and after each step that drops any.
-- uses: distinct_movies, clean_movies
SELECT
    (SELECT count(*) FROM movies) AS rows_read,
    (SELECT count(*) FROM distinct_movies) AS rows_distinct,
    (SELECT count(*) FROM distinct_movies WHERE title IS NOT NULL AND genre IS NOT NULL) AS rows_named,
    (SELECT count(*) FROM clean_movies) AS rows_clean
