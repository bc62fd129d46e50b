-- The films with the day that their release date names, if it is written year first.
-- uses: clean_movies
SELECT * EXCLUDE (written), TRY_CAST(
    CASE
        WHEN regexp_full_match(written, '\d{4}') THEN written || '-1-1'
        WHEN regexp_full_match(written, '\d{4}-\d\d?') THEN written || '-1'
        ELSE regexp_extract(written, '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1)
    END AS DATE
) AS release_day
FROM (SELECT *, trim(release_date, ' ') AS written FROM clean_movies)
