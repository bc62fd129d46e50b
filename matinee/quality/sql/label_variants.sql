-- Genres and directors that are spelled in several ways.
-- DuckDB has NFC but not NFKC, so of the compatibility characters this folds only the no-break space.
-- uses: clean_movies
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS peliculas, sum(global_box_office) AS revenue_total,
        trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \x{a0}]+', ' ', 'g'), ' ') AS folded
    FROM clean_movies UNPIVOT (spelling FOR column_name IN (genre, director))
    GROUP BY column_name, spelling
)
SELECT column_name, spelling,
    first(spelling) OVER (PARTITION BY column_name, folded ORDER BY peliculas DESC, spelling) AS preferred,
    peliculas, revenue_total
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
