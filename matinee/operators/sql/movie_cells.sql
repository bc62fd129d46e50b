-- The raw movie rows, with empty text as null.
SELECT nullif(COLUMNS(*), '') FROM movies
