-- The ratings that have a year and more than spaces for a title, with the key that they are matched by.
-- uses: clean_ratings
SELECT trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS match_key, year,
    CASE WHEN rating BETWEEN 0 AND 10 THEN rating END AS valid_rating
FROM clean_ratings
WHERE year IS NOT NULL AND match_key <> ''
