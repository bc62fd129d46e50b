-- The number of films per genre and opening class.
-- uses: films_with_opening_class
SELECT genre, tipo_arranque, count(*) AS peliculas
FROM films_with_opening_class
GROUP BY genre, tipo_arranque
ORDER BY genre, tipo_arranque
