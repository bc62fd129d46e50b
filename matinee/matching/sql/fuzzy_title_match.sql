-- For each rating without an exact film, the films within one edit and one year, and the best of them.
-- uses: keyed_films, keyed_ratings
WITH film AS (SELECT DISTINCT match_key, year FROM keyed_films WHERE match_key IS NOT NULL),
rated AS (SELECT match_key, year FROM keyed_ratings EXCEPT SELECT * FROM film),
-- DuckDB's levenshtein counts bytes, of which a character has up to four, so it only narrows the search.
near AS (
    SELECT rated.match_key AS r, rated.year AS rating_year, film.match_key AS f, film.year AS film_year
    FROM rated JOIN film ON film.year BETWEEN rated.year::BIGINT - 1 AND rated.year::BIGINT + 1
    WHERE CASE WHEN abs(length(r) - length(f)) <= 1 THEN levenshtein(r, f) <= 4 END
)
SELECT r AS rating_key, rating_year, count(*) OVER rating AS candidates, f AS film_key, film_year,
    (r <> f)::INTEGER AS edits
FROM near
WHERE list_bool_or([
    left(r, i - 1) = left(f, i - 1) AND (r[i + 1:] = f[i + 1:] OR r[i:] = f[i + 1:] OR r[i + 1:] = f[i:])
    FOR i IN generate_series(1, length(r) + 1)
])
WINDOW rating AS (PARTITION BY r, rating_year)
QUALIFY row_number() OVER (rating ORDER BY edits, abs(film_year - rating_year), film_year, f) = 1
