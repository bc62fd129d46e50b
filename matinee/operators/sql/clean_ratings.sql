-- The ratings: distinct raw rows with a title, and with their numbers converted.
SELECT
    title,
    TRY_CAST(rating AS DOUBLE) AS rating,
    TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
    votes
FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM ratings)
WHERE title IS NOT NULL
