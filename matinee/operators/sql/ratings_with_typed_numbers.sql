-- The raw rating rows with rating and year as numbers.
SELECT
    nullif(title, '') AS title,
    TRY_CAST(rating AS DOUBLE) AS rating,
    TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
    nullif(votes, '') AS votes
FROM ratings
