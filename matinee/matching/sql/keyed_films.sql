-- The films with their title in lower case and with single spaces; null if nothing is left.
-- uses: clean_movies
SELECT *, nullif(trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' '), '') AS match_key, release_year AS year
FROM clean_movies
